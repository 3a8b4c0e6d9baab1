"""Placeholder values, limits and cleaning rules shared across jobs."""

from dataclasses import dataclass
from datetime import datetime, time

# Placeholders for missing or redacted values.
NOT_FOUND = "N/A"
OTHER_DISTRICT = "Autre secteur"
UNKNOWN_DISTRICT = "Unknown"
UNKNOWN_DATE = "Date Unknown"
PHONE_MARKER = "[PHONE_REDACTED]"

# Maximum result pages per category, for the nightly run and for a single-category run.
NIGHTLY_PAGE_LIMIT = 50
CATEGORY_PAGE_LIMIT = 10

# Start time of the nightly run, and the default run timestamp for the built-in queries.
NIGHTLY_START = time(2, 12)
DEFAULT_RUN_TIME = datetime(2026, 3, 31, 2, 12)


@dataclass(frozen=True)
class SurfaceBand:
    """Valid surface area range for a category, in square metres. Unset bounds are not enforced."""

    category: str
    above: int | None = None
    at_least: int | None = None
    at_most: int | None = None


@dataclass(frozen=True)
class CleaningRules:
    """Validation rules that a staged row must pass to become a clean listing.

    Attributes:
        price_floor: Prices up to this many dirhams are rents, deposits or placeholders rather than sale prices.
        fence_width: How many interquartile ranges (IQR) a price may lie outside its category's quartiles.
        age_year: Reference year for computing a building's age.
        surface_bands: Surface area bounds by category. Other categories accept any positive area.
    """

    price_floor: int = 100_000
    fence_width: float = 1.5
    age_year: int = 2026
    surface_bands: tuple[SurfaceBand, ...] = (
        SurfaceBand("Appartement", at_least=20, at_most=1000),
        SurfaceBand("Villa_Riad", above=80),
        SurfaceBand("Terrain_Ferme", above=50),
        SurfaceBand("Bureau_Plateau", above=10),
        SurfaceBand("Commerce", above=10),
    )


DEFAULT_RULES = CleaningRules()
