"""Default arguments for the predefined queries."""

from datetime import date, datetime

from scene_ledger.functions.geometry import Box

NOW = datetime(2025, 1, 1)
QUARTER_START = datetime(2024, 10, 1)
LAST_MONTH = date(2024, 12, 1)
SEASON_START = date(2024, 5, 1)
FOCUS_TILES = ("33VVH", "33VVJ", "33VWH", "33VWJ")
FOCUS_AREA = Box(min_x=13.0, min_y=59.5, max_x=16.5, max_y=62.0)
PRODUCT = "msi_l2a"
WORKER = "std-resident-0"
TENANT = "acct7q"
