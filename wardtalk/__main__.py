"""Entry point for ``python -m wardtalk`` and ``spark-submit``."""

from wardtalk.cli import main

if __name__ == "__main__":
    main()
