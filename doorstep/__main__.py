"""Entry point for the preparation job: run ``python -m doorstep INPUT OUTPUT`` or ``spark-submit`` this file."""

from doorstep.cli import main

if __name__ == "__main__":
    main()
