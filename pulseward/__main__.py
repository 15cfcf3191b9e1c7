"""Command-line entry point."""

from pulseward.cli import main

if __name__ == "__main__":
    main()
