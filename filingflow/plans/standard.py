"""Applications with clean, typed columns that group and join reliably."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingflow.functions.casts import decimal_number, local_datetime
from filingflow.functions.text import composed, trim_ws

#: Raw columns that the clean ones are made from.
READ = [
    "application_number", "funding_year", "billed_entity_name", "billed_entity_state", "billed_entity_zip", "latitude", "longitude",
    "created_datetime", "certified_datetime", "last_modified_datetime", "number_of_eligible_entities",
]


def coordinates() -> tuple[Column, Column]:
    """Latitude and longitude: both, or NULL for both where they are outside the globe or both 0."""
    latitude, longitude = decimal_number("latitude"), decimal_number("longitude")
    placed = latitude.between(-90, 90) & longitude.between(-180, 180) & ((latitude != 0) | (longitude != 0))
    return F.when(placed, latitude), F.when(placed, longitude)


def standardised_applications(stg_b: DataFrame) -> DataFrame:
    """One clean row per staged application. A value that can't be read becomes NULL; no value fails the job or drops a row.

    * Names: composed Unicode, single spaces. States: two capital letters. ZIP codes: five digits, without the +4 part, lost
      zeros put back.
    * Coordinates: both or none. Outside the globe, or both 0, they say nothing.
    * Times: ISO-8601 without zone, as local time.
    """
    name = F.trim(F.regexp_replace(composed(F.col("billed_entity_name")), r"[ \t\r\n]+", " "))
    state, zip_code = trim_ws("billed_entity_state"), trim_ws(F.split("billed_entity_zip", "-")[0])
    latitude, longitude = coordinates()
    entities = trim_ws("number_of_eligible_entities")
    return stg_b.select(
        "application_number", "funding_year", F.when(name != "", name).alias("entity_name"),
        F.when(state.rlike("^[A-Za-z]{2}$"), F.upper(state)).alias("state"),
        F.when(zip_code.rlike("^[0-9]{1,5}$"), F.lpad(zip_code, 5, "0")).alias("zip5"),
        latitude.alias("latitude"), longitude.alias("longitude"),
        local_datetime("created_datetime").alias("created_at"), local_datetime("certified_datetime").alias("certified_at"),
        local_datetime("last_modified_datetime").alias("last_modified_at"),
        F.when(entities.rlike("^[+-]?[0-9]+$"), entities.try_cast("bigint")).alias("eligible_entities"))
