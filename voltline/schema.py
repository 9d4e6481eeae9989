"""Table schemas and the fixed vocabularies of the registration data."""

from __future__ import annotations

from pyspark.sql.types import (ArrayType, BooleanType, DateType, DoubleType,
                               IntegerType, LongType, StringType, StructField,
                               StructType, TimestampNTZType)

# Served fact table: one row per load of a (country, month, fuel, make) count.
REGISTRATIONS = StructType([
    StructField("country", StringType(), False),
    StructField("date", DateType(), False),
    StructField("fuel_type", StringType(), True),
    StructField("make", StringType(), True),
    StructField("registrations", DoubleType(), True),
    StructField("feed", StringType(), True),
    StructField("loaded_at", TimestampNTZType(), True),
])
FACT_COLUMNS = [f.name for f in REGISTRATIONS.fields]
# The served fact table is stored partitioned by country.
FACT_PARTITIONS = ["country"]

# Registrations by make for countries whose fuel breakdown comes separately.
MAKE_TOTALS = StructType([
    StructField("country", StringType(), False),
    StructField("date", DateType(), False),
    StructField("make", StringType(), True),
    StructField("registrations", DoubleType(), True),
    StructField("loaded_at", TimestampNTZType(), True),
])

TOP_MAKERS = StructType([
    StructField("country", StringType(), False),
    StructField("date", DateType(), False),
    StructField("make", StringType(), False),
    StructField("bev_sales", DoubleType(), True),
    StructField("bev_percentage", DoubleType(), True),
])

# Raw landed wide-CSV lines and workbook sheet rows.
CSV_LINES = StructType([
    StructField("line_id", LongType(), False),
    StructField("path", StringType(), False),
    StructField("line_no", IntegerType(), False),
    StructField("text", StringType(), False),
    StructField("landed_at", TimestampNTZType(), False),
])

SHEET_ROWS = StructType([
    StructField("path", StringType(), False),
    StructField("sheet", IntegerType(), False),
    StructField("sheet_name", StringType(), True),
    StructField("row_idx", IntegerType(), False),
    StructField("cells", ArrayType(StringType()), False),
])

COUNTRIES = StructType([
    StructField("country", StringType(), False),
    StructField("has_makes", BooleanType(), False),
    StructField("feed", StringType(), False),
])

# Date floors of the served views: fuel and adoption history starts in 2018,
# manufacturer market share in 2019.
HISTORY_START = "2018-01-01"
MAKE_SHARE_START = "2019-01-01"

# The fuel label that counts as battery-electric everywhere in the views.
BEV = "BEV"

# Fuel categories offered by the dashboard.
DASHBOARD_FUELS = ("Petrol", "Diesel", "BEV", "HEV", "PHEV", "FHEV", "ICE")

# Workbook fuel-row labels (German) and the category each is stored under.
WORKBOOK_FUEL_CATEGORIES = {
    "Benzin": "petrol",
    "Diesel": "diesel",
    "Hybrid HEV + MHEV": "FHEV",
    "Plug-In PHEV* + REX": "PHEV",
    "Elektrisch/BEV": "BEV",
    "Elektrisch": "BEV",
    "CNG": "other",
    "Wasserstoff/Elektrisch": "other",
    "Diverse": "other",
}

# The fuel category of each source label, whatever its letter case.
FUEL_CATEGORIES = {
    "BEV": ("BEV", "Electricity", "Elektrisch", "Elektrisch/BEV"),
    "PHEV": ("PHEV", "Petrol/Electricity (plug-in)", "Plug-In PHEV* + REX"),
    "HEV": ("HEV", "Petrol/Electricity (hybrid)"),
    "FHEV": ("FHEV", "Hybrid HEV + MHEV"),
    "Petrol": ("Petrol", "Benzin"),
    "Diesel": ("Diesel",),
    "ICE": ("ICE",),
    "Other": ("Other", "Gas", "CNG", "Wasserstoff/Elektrisch", "Diverse"),
}

# Workbook layout: the header row number, the header text of column A that
# heads the make block, the marker that ends the make block, the first label
# of the fuel block and the block's length in rows.
WORKBOOK_HEADER_ROW = 9
WORKBOOK_MAKE_HEADER = "Marken / marques"
WORKBOOK_TOTAL_MARKER = "Total"
WORKBOOK_FUEL_MARKER = "Benzin"
WORKBOOK_FUEL_BLOCK_ROWS = 8
# Column holding the month's count (column D), 1-based.
WORKBOOK_COUNT_COLUMN = 4

# The three leading columns of a wide CSV; every later column is a make.
WIDE_ID_COLUMNS = ("Month", "Year", "Driving power")

# Short country keys shown with a fixed display label.
COUNTRY_DISPLAY_NAMES = {"nz": "New Zealand", "hk": "Hong Kong"}
UPPER_CASE_COUNTRIES = ("us", "uk")
