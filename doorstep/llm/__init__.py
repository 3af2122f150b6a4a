"""Operators that turn a text corpus into training data for language models.

Operators take their input column names as parameters. Reporting operators return only the id and their output columns,
while filters and transformations return only the input columns, so extra input columns cannot cause name collisions.
Empty input produces empty output. The rest of the library does not depend
on this package.
"""
