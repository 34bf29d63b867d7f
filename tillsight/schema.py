"""Column names and schemas of the sale-line tables."""

from pyspark.sql.types import (DoubleType, LongType, StringType, StructField,
                               StructType, TimestampNTZType)

# The seven columns of a till record, in till-file order.
TRANSACTION_COLUMNS = ["ts", "location", "item_id", "employee_id", "employee_name", "item", "price"]

# Loaded sale lines add the till file and the arrival time.
POS_LINE_COLUMNS = TRANSACTION_COLUMNS + ["source_file", "ingested_at"]

TRANSACTION_SCHEMA = StructType([
    StructField("ts", TimestampNTZType()),
    StructField("location", StringType()),
    StructField("item_id", LongType()),
    StructField("employee_id", LongType()),
    StructField("employee_name", StringType()),
    StructField("item", StringType()),
    StructField("price", DoubleType()),
])

POS_LINE_SCHEMA = StructType(TRANSACTION_SCHEMA.fields + [
    StructField("source_file", StringType()),
    StructField("ingested_at", TimestampNTZType()),
])

# Header of a till CSV file; its fields map by position onto TRANSACTION_COLUMNS.
CSV_HEADER = "DateTime,Location,ItemID,Transaction EmployeeID,Employee Name,Item,Price"

# Combo categories of the menu: burger 1, fry 2, drink and shake pooled as beverage 3.
COMBO_CATEGORIES = {1: 1, 2: 2, 3: 3, 4: 3}
# Names of the combo categories, for report columns.
COMBO_CATEGORY_NAMES = {1: "burger", 2: "fry", 3: "beverage"}

# A basket is the lines rung by one employee at one location at one time.
BASKET_KEYS = ["ts", "location", "employee_id"]

# A shift is one employee's lines on one calendar date.
SHIFT_KEYS = ["employee_id", "shift_date"]
