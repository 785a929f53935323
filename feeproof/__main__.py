"""Entry point for `python -m feeproof` and spark-submit."""

from feeproof.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
