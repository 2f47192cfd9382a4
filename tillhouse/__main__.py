"""Entry point for ``python -m tillhouse``. With spark-submit, pass this file as the application."""

from tillhouse.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
