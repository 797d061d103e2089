"""Column expressions used by the jobs."""

from feedmart.functions.scalar import age_years, contains_ci, round_half_even, second_token
from feedmart.functions.json_text import is_json_object

__all__ = ["age_years", "contains_ci", "round_half_even", "second_token", "is_json_object"]
