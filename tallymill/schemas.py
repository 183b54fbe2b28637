"""Explicit schemas for all inputs, so jobs avoid a schema inference pass."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
)

TEXT = StringType()
LONG = LongType()
PRICE = DecimalType(18, 6)


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _orders(amount_type: DecimalType, **leading_columns: DataType) -> StructType:
    return _schema(
        **leading_columns,
        order_id=TEXT,
        order_date=DateType(),
        customer_id=TEXT,
        customer_segment=TEXT,
        payment_method=TEXT,
        region=TEXT,
        order_amount=amount_type,
    )


ORDER_COLUMNS = (
    "order_id",
    "order_date",
    "customer_id",
    "product",
    "quantity",
    "unit_price",
)
CUSTOMER_COLUMNS = ("customer_id", "customer_name", "segment", "region")
LOG_FIELDS = ("timestamp", "endpoint", "method", "status", "response_time_ms")

SALES = _schema(date=TEXT, product=TEXT, category=TEXT, quantity=LONG, price=PRICE)
ORDER_LINES = _schema(
    order_id=TEXT,
    order_date=TEXT,
    customer_id=TEXT,
    product=TEXT,
    quantity=LONG,
    unit_price=PRICE,
)
CUSTOMERS = _schema(customer_id=TEXT, customer_name=TEXT, segment=TEXT)
CUSTOMER_MASTER = _schema(row_no=LONG, **dict.fromkeys(CUSTOMER_COLUMNS, TEXT))
SALES_ORDERS = _orders(DecimalType(10, 2))
ORDER_FEED = _orders(DecimalType(14, 2), feed_seq=LONG)
RAW_ORDERS = _schema(row_no=LONG, **dict.fromkeys(ORDER_COLUMNS, TEXT))
WHOLE_FILES = _schema(file_id=LONG, file_name=TEXT, body=TEXT)
LOG_LINES = _schema(line_id=LONG, file_name=TEXT, line=TEXT)
API_LOGS = _schema(log_id=LONG, **dict.fromkeys(LOG_FIELDS, TEXT))
LOG_RECEIPTS = _schema(receipt_id=LONG, log_id=LONG, gateway=TEXT, received_at=TEXT)

TABLES = {
    "api_log_lines": LOG_LINES,
    "api_log_receipts": LOG_RECEIPTS,
    "api_logs": API_LOGS,
    "customer_master": CUSTOMER_MASTER,
    "order_csv_files": WHOLE_FILES,
    "order_lines": ORDER_LINES,
    "raw_orders": RAW_ORDERS,
    "sales_json_files": WHOLE_FILES,
    "sales_order_feed": ORDER_FEED,
    "sales_orders": SALES_ORDERS,
    "sales_records": SALES,
}
