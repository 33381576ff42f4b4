"""Entry point for ``python -m quizmill`` and ``spark-submit``."""

from quizmill.cli import main

if __name__ == "__main__":
    main()
