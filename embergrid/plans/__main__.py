"""Entry point for ``python -m embergrid.plans``, which lists or runs the built-in analyses."""

from embergrid.plans.catalog import main

if __name__ == "__main__":
    main()
