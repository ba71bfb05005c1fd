"""Paths and schemas of the raw files in the landing area."""

SALES_FOLDER = "raw/sales"
SALES_FIELDS = "sales_id bigint, customer_id bigint, product_name string, sales_amount decimal(10,2), sales_date date"

CUSTOMER_FOLDER = "customer"
CUSTOMER_FIELDS = """
    customer_id bigint, customer_name string, email string, phone string, address string, created_at date"""
CUSTOMER_COLUMNS = (
    "customer_id",
    "customer_name",
    "email",
    "phone",
    "address",
    "created_at",
)

DATASETS_FOLDER = "datasets"
PRODUCTS_FILE = "products.csv"
PRODUCT_FIELDS = "product_id bigint, product_name string, category string, price decimal(10,2), stock int"

ORDERS_FOLDER = "raw/orders"
ORDER_DOCUMENT_SCHEMA = """struct<
    order_id: bigint,
    customer: struct<id: bigint, name: string, tier: string>,
    items: array<struct<sku: string, qty: bigint>>,
    total: double>"""

SALES_DOCUMENTS_FOLDER = "raw/sales_json"
# The amount and date are cast downstream so that one malformed value does not invalidate the whole file. A variant
# preserves full numeric precision, whereas reading a number as a string would convert it through a double.
SALES_RECORD_SCHEMA = "struct<SalesID: bigint, CustomerID: bigint, ProductName: string, SalesAmount: variant, SalesDate: string>"
