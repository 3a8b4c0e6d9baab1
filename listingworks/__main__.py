"""Entry point for ``python -m listingworks`` and for ``spark-submit``."""

from listingworks.cli import main

if __name__ == "__main__":
    main()
