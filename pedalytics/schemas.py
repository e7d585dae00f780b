"""Schemas of the raw tables as landed, of the Silver tables and of the manifest.

Raw tables keep dates as text (``M/d/yyyy``, as the source files write them);
the Silver layer parses them. Keys of products and customers are 64-bit.
"""

from pyspark.sql import types as T

S, I, L = T.StringType(), T.IntegerType(), T.LongType()
MONEY = T.DecimalType(18, 4)
TS = T.TimestampNTZType()


def _struct(*fields):
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


RAW_ORDER_LINES = _struct(
    ("OrderDate", S), ("StockDate", S), ("OrderNumber", S), ("ProductKey", L),
    ("CustomerKey", L), ("TerritoryKey", I), ("OrderLineItem", I), ("OrderQuantity", I),
    ("SourceFile", S), ("LoadedAt", TS),
)
RAW_PRODUCT_RETURNS = _struct(
    ("ReturnDate", S), ("TerritoryKey", I), ("ProductKey", L), ("ReturnQuantity", I),
    ("SourceFile", S), ("LoadedAt", TS),
)
PRODUCTS = _struct(
    ("ProductKey", L), ("ProductSubcategoryKey", I), ("ProductSKU", S), ("ProductName", S),
    ("ModelName", S), ("ProductDescription", S), ("ProductColor", S), ("ProductSize", S),
    ("ProductStyle", S), ("ProductCost", MONEY), ("ProductPrice", MONEY),
)
PRICE_LISTS = _struct(("ProductKey", L), ("PriceDate", S), ("ListPrice", MONEY), ("SourceFile", S), ("LoadedAt", TS))
PRODUCT_CATEGORIES = _struct(("ProductCategoryKey", I), ("CategoryName", S))
PRODUCT_SUBCATEGORIES = _struct(
    ("ProductSubcategoryKey", I), ("SubcategoryName", S), ("ProductCategoryKey", I),
)
TERRITORIES = _struct(("SalesTerritoryKey", I), ("Region", S), ("Country", S), ("Continent", S))
RAW_CALENDAR = _struct(("Date", S))
RAW_CUSTOMERS = _struct(
    ("CustomerKey", L), ("Prefix", S), ("FirstName", S), ("LastName", S), ("BirthDate", S),
    ("MaritalStatus", S), ("Gender", S), ("EmailAddress", S), ("AnnualIncome", S),
    ("TotalChildren", I), ("EducationLevel", S), ("Occupation", S), ("HomeOwner", S),
)
MANIFEST = _struct(("p_rel_url", S), ("p_sink_folder", S), ("p_file_name", S))

RAW_SCHEMAS = {
    "order_lines": RAW_ORDER_LINES,
    "product_returns": RAW_PRODUCT_RETURNS,
    "products": PRODUCTS,
    "product_price_lists": PRICE_LISTS,
    "product_categories": PRODUCT_CATEGORIES,
    "product_subcategories": PRODUCT_SUBCATEGORIES,
    "territories": TERRITORIES,
    "calendar_days": RAW_CALENDAR,
    "customers": RAW_CUSTOMERS,
    "source_manifest": MANIFEST,
}

# The data columns of one yearly sales file, in file order.
SALES_FILE_COLUMNS = [
    "OrderDate", "StockDate", "OrderNumber", "ProductKey",
    "CustomerKey", "TerritoryKey", "OrderLineItem", "OrderQuantity",
]
RETURN_FILE_COLUMNS = ["ReturnDate", "TerritoryKey", "ProductKey", "ReturnQuantity"]
LINEAGE_COLUMNS = ["SourceFile", "LoadedAt"]
