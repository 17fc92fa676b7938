"""Column lists and Spark schemas of the raw, staged and mart layers."""

from __future__ import annotations

from pyspark.sql import types as T

# Columns of the raw application table, in stored order (55 text columns).
BASIC_COLUMNS = [
    "application_number", "form_nickname", "funding_year", "form_status",
    "allowable_contract_date", "created_datetime", "created_by", "certified_datetime",
    "certified_by", "last_modified_datetime", "last_modified_by", "ben",
    "billed_entity_name", "organization_status", "organization_type", "applicant_type",
    "website_url", "latitude", "longitude", "ben_registration_number",
    "billed_entity_address1", "billed_entity_address2", "billed_entity_city",
    "billed_entity_state", "billed_entity_zip", "billed_entity_email", "billed_entity_phone",
    "number_of_eligible_entities", "contact_name", "contact_address1", "contact_city",
    "contact_state", "contact_zip", "contact_phone", "contact_email",
    "technical_contact_name", "technical_contact_title", "technical_contact_phone",
    "technical_contact_email", "authorized_person_name", "authorized_person_address",
    "authorized_person_city", "authorized_person_state", "authorized_person_zip",
    "authorized_person_phone", "authorized_person_email", "authorized_person_title",
    "authorized_person_employer", "category_one_description", "rfp_identifier",
    "state_or_local_restrictions", "all_public_schools_districts", "all_non_public_schools",
    "all_libraries", "form_version",
]

# Keys the API sends for applications beyond the stored raw columns.
BASIC_EXTRA_COLUMNS = ["location", "consortium_member_count"]

# Raw application columns as loaded from the API: stored columns, then the extras.
BASIC_LOAD_COLUMNS = BASIC_COLUMNS + BASIC_EXTRA_COLUMNS

# Columns of the raw line-item table, in stored order (12 text columns).
SERVICE_COLUMNS = [
    "application_number", "funding_year", "service_category", "service_type", "function",
    "entities", "quantity", "unit", "installation_initial_configuration", "manufacturer",
    "rfp_identifier", "form_version",
]

# Mart columns: twelve from the application, then seven from the line item.
MART_APPLICATION_COLUMNS = [
    "application_number", "funding_year", "form_nickname", "form_status",
    "billed_entity_name", "billed_entity_state", "applicant_type", "organization_type",
    "latitude", "longitude", "number_of_eligible_entities", "form_version",
]
MART_LINE_COLUMNS = [
    "service_category", "service_type", "function", "entities", "quantity", "unit",
    "manufacturer",
]
MART_COLUMNS = MART_APPLICATION_COLUMNS + MART_LINE_COLUMNS

# What reports and analyses read of an application; these columns decide between equally preferred versions first.
REPORT_COLUMNS = MART_APPLICATION_COLUMNS + ["ben", "created_datetime", "certified_datetime", "rfp_identifier"]

# The join key between applications and line items.
APPLICATION_YEAR_KEY = ["application_number", "funding_year"]

# Resource names used by the paged API.
BASIC_RESOURCE = "basic_info"
SERVICES_RESOURCE = "services_requested"

# Record id field sent with every API record.
ROW_ID_FIELD = ":id"


def all_string_schema(columns: list[str]) -> T.StructType:
    """Nullable text schema for the given column names."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


RAW_BASIC_SCHEMA = all_string_schema(BASIC_COLUMNS)
RAW_BASIC_LOAD_SCHEMA = all_string_schema(BASIC_LOAD_COLUMNS)
RAW_SERVICES_SCHEMA = all_string_schema(SERVICE_COLUMNS)

API_PAGES_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType(), True),
    T.StructField("fetch_id", T.LongType(), True),
    T.StructField("run_no", T.IntegerType(), True),
    T.StructField("resource", T.StringType(), True),
    T.StructField("select_clause", T.StringType(), True),
    T.StructField("page_offset", T.LongType(), True),
    T.StructField("page_limit", T.IntegerType(), True),
    T.StructField("attempt", T.IntegerType(), True),
    T.StructField("requested_at", T.TimestampNTZType(), True),
    T.StructField("http_status", T.IntegerType(), True),
    T.StructField("body", T.StringType(), True),
])
