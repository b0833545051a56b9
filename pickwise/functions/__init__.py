"""Column expressions shared by the operators. All are built-in Spark expressions."""

from pickwise.functions.keys import (
    KEY_BASE,
    MAX_CHAMPION_ID,
    MIN_CHAMPION_ID,
    TEAM_SIZE,
    is_champion_id,
    team_key,
    team_key_digits,
)
from pickwise.functions.text import (
    account_id_from_file,
    champion_id_from_text,
    file_key,
    patch_of,
    player_key_of_name,
    rstrip_space,
    two_decimals,
    utc_day,
    version_order,
)

__all__ = [
    "KEY_BASE",
    "MAX_CHAMPION_ID",
    "MIN_CHAMPION_ID",
    "TEAM_SIZE",
    "account_id_from_file",
    "champion_id_from_text",
    "file_key",
    "is_champion_id",
    "patch_of",
    "player_key_of_name",
    "rstrip_space",
    "team_key",
    "team_key_digits",
    "two_decimals",
    "utc_day",
    "version_order",
]
