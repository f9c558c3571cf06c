"""The persisted setting that pauses and resumes dispatch of new scenes."""

import json

from pyspark.sql import functions as F

from scene_ledger.sources.settings import POWER
from scene_ledger.sources.store import Replace, Store, Version
from scene_ledger.sources.tables import SETTINGS


def update_setting(store: Store, name: str, value: object) -> Version:
    """Store a value as JSON in the setting with this exact name. Unknown names are not inserted."""
    matches_name = F.col("variable_name") == name
    new_value = F.when(matches_name, json.dumps(value)).otherwise(F.col("value"))

    def update(version: Version) -> Version:
        settings = version.read(SETTINGS).withColumn("value", new_value)
        return version.stage(Replace(SETTINGS, settings))

    return store.update(update)


def shut_down(store: Store) -> Version:
    """Pause dispatch of new scenes. Running jobs, retries, updates and deletes continue."""
    return update_setting(store, POWER, "off")


def start_up(store: Store) -> Version:
    """Resume dispatch of new scenes."""
    return update_setting(store, POWER, "on")
