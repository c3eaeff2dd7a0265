"""Command-line entry point."""

from creditmart.cli import main

if __name__ == "__main__":
    main()
