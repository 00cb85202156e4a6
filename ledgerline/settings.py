"""Business rules that can be configured without code changes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

# Exchange rates (USD per unit), currency symbols, and multipliers for magnitude suffixes.
FX_RATES = {"USD": 1.0, "EUR": 1.1, "GBP": 1.27, "JPY": 1 / 150}
CURRENCY_SIGNS = {"$": "USD", "€": "EUR", "£": "GBP", "¥": "JPY"}
SCALE_WORDS = {"billion": 1e9, "million": 1e6, "b": 1e9, "m": 1e6}

# Placeholder values that sources use for missing and undisclosed amounts.
MISSING_WORDS = ("", "n/a", "na", "none", "null", "-")
UNDISCLOSED_WORDS = ("not disclosed", "undisclosed")

# Legal suffixes that do not distinguish one company from another.
LEGAL_SUFFIXES = (
    "inc.",
    "inc",
    "corporation",
    "corp.",
    "corp",
    "technologies",
    "technology",
    "limited",
    "ltd.",
    "ltd",
    "llc",
    "plc",
)


@dataclass(frozen=True, eq=False)
class Settings:
    """Rules for cleaning, matching, size banding and exporting. Words must be lowercase."""

    fx_rates: Mapping[str, float] = field(default_factory=FX_RATES.copy)
    currency_signs: Mapping[str, str] = field(default_factory=CURRENCY_SIGNS.copy)
    scale_words: Mapping[str, float] = field(default_factory=SCALE_WORDS.copy)
    missing_words: Sequence[str] = MISSING_WORDS
    undisclosed_words: Sequence[str] = UNDISCLOSED_WORDS
    read_leading_usd: bool = False

    legal_suffixes: Sequence[str] = LEGAL_SUFFIXES
    accept_score: float = 0.90
    review_score: float = 0.80

    small_company_max: int = 9_999
    medium_company_max: int = 30_000

    ai_code: str = "AI_ML"
    ai_year_min: int = 2022
    ai_year_max: int = 2024
    ai_min_arr_usd: int = 50_000_000

    embedding_model: str = "newsvec-2"
    retiring_embedding_model: str = "newsvec-1"
    embedding_dimensions: int = 384
    neighbour_count: int = 3

    def __post_init__(self) -> None:
        missing_currencies = {"USD", *self.currency_signs.values()} - set(self.fx_rates)
        if missing_currencies:
            raise ValueError(f"fx_rates has no rate for {sorted(missing_currencies)}")
        if any(len(symbol) != 1 for symbol in self.currency_signs):
            raise ValueError("a currency sign must be a single character")
        if not self.review_score <= self.accept_score <= 1:
            raise ValueError("expected review_score <= accept_score <= 1")
        if self.small_company_max > self.medium_company_max:
            raise ValueError("small_company_max is above medium_company_max")


DEFAULT_SETTINGS = Settings()
