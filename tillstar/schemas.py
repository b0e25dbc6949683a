"""Schemas for the warehouse's bronze, silver and gold tables."""

from tillstar.tables import Table, index_by_name

# `row_id` is the position of the source row in its feed or file.
_BRONZE_AUDIT_COLUMNS = {"row_id": "bigint", "loaded_at": "timestamp"}
_SILVER_AUDIT_COLUMNS = {"row_id": "bigint", "transformed_at": "timestamp"}

# Bronze columns that have a shorter name in the CSV files.
_CSV_NAME_BY_COLUMN = {
    "customer_type": "type",
    "order_no": "order",
    "order_date": "date",
}


def _build_bronze_table(table_name: str, **widths: int) -> Table:
    return Table(
        table_name,
        dict.fromkeys(widths, "string"),
        key=("row_id",),
        audit=_BRONZE_AUDIT_COLUMNS,
        widths=widths,
    )


def get_id_column(bronze_table: Table) -> str:
    """Return the name of the column that holds the source row's natural key."""
    return next(iter(bronze_table.columns))


def file_name(bronze_table: Table) -> str:
    return f"{bronze_table.name}.csv"


def get_csv_columns(bronze_table: Table) -> list[str]:
    """Return the normalised CSV header names expected for a bronze table's columns."""
    return [_CSV_NAME_BY_COLUMN.get(name, name) for name in bronze_table.columns]


BRONZE = index_by_name(
    _build_bronze_table(
        "customers",
        customer_id=50,
        name=100,
        city=80,
        registration_date=30,
        customer_type=30,
    ),
    _build_bronze_table("stores", store=50, title=100, city=80, region=50),
    _build_bronze_table("products", product=50, title=100, category=50, cost=20),
    _build_bronze_table(
        "orders", order_no=50, customer_name=100, store=50, order_date=30, status=30
    ),
    _build_bronze_table(
        "order_items", item=50, order_no=50, product=100, qty=20, price=20
    ),
)

SILVER = index_by_name(
    Table(
        "customers",
        {
            "customer_id": "string",
            "name": "string",
            "city": "string",
            "registration_date": "date",
            "customer_type": "string",
        },
        key=("customer_id",),
        audit=_SILVER_AUDIT_COLUMNS,
    ),
    Table(
        "stores",
        {"store_id": "string", "title": "string", "city": "string", "region": "string"},
        key=("store_id",),
        audit=_SILVER_AUDIT_COLUMNS,
    ),
    Table(
        "products",
        {
            "product_id": "string",
            "title": "string",
            "category": "string",
            "cost": "decimal(10,2)",
        },
        key=("product_id",),
        audit=_SILVER_AUDIT_COLUMNS,
        bounded=("cost",),
    ),
    Table(
        "orders",
        {
            "order_id": "string",
            "customer_id": "string",
            "customer_name": "string",
            "store_id": "string",
            "order_date": "date",
            "status": "string",
        },
        key=("order_id",),
        audit=_SILVER_AUDIT_COLUMNS,
        links={"customer_id": "customers", "store_id": "stores"},
        matched="customer_id",
    ),
    Table(
        "order_items",
        {
            "item_id": "string",
            "order_id": "string",
            "product_id": "string",
            "product_title": "string",
            "quantity": "int",
            "unit_price": "decimal(10,2)",
        },
        key=("item_id",),
        audit=_SILVER_AUDIT_COLUMNS,
        links={"order_id": "orders", "product_id": "products"},
        bounded=("quantity", "unit_price"),
        matched="product_id",
    ),
)

# Dimension length limits are not enforced: quarantining a dimension row would also exclude all sales that reference it.
GOLD = index_by_name(
    Table(
        "dim_date",
        {
            "date_key": "int",
            "full_date": "date",
            "year": "smallint",
            "quarter": "smallint",
            "month": "smallint",
            "week": "smallint",
            "day_of_week": "smallint",
            "day_of_month": "smallint",
        },
        key=("date_key",),
        audit={"transformed_at": "timestamp"},
        required=("date_key", "full_date"),
    ),
    Table(
        "dim_customer",
        {
            "customer_id": "string",
            "name": "string",
            "city": "string",
            "customer_type": "string",
            "registration_date": "date",
        },
        key=("customer_id",),
        audit=_SILVER_AUDIT_COLUMNS,
        widths={"name": 100, "city": 80, "customer_type": 30},
        enforced=False,
    ),
    Table(
        "dim_product",
        {
            "product_id": "string",
            "title": "string",
            "category": "string",
            "cost": "decimal(12,2)",
        },
        key=("product_id",),
        audit=_SILVER_AUDIT_COLUMNS,
        widths={"title": 100, "category": 50},
        enforced=False,
    ),
    Table(
        "dim_store",
        {"store_id": "string", "title": "string", "city": "string", "region": "string"},
        key=("store_id",),
        audit=_SILVER_AUDIT_COLUMNS,
        widths={"title": 100, "city": 80, "region": 50},
        enforced=False,
    ),
    Table(
        "fact_sales",
        {
            "item_id": "string",
            "order_id": "string",
            "date_key": "int",
            "customer_id": "string",
            "store_id": "string",
            "product_id": "string",
            "quantity": "int",
            "unit_price": "decimal(12,2)",
            "revenue": "decimal(15,2)",
            "cost": "decimal(15,2)",
            "margin": "decimal(15,2)",
        },
        key=("item_id",),
        audit=_SILVER_AUDIT_COLUMNS,
        required=("item_id", "order_id", "quantity"),
        links={
            "date_key": "dim_date",
            "store_id": "dim_store",
            "product_id": "dim_product",
            "customer_id": "dim_customer",
        },
        bounded=("revenue", "cost", "margin"),
    ),
)

LAYERS = {"bronze": BRONZE, "silver": SILVER, "gold": GOLD}
