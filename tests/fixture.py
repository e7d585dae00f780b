"""A hand-sized set of raw tables with the edge cases the real data lacks.

All rows are made up for the tests: an unsold category, a product whose
subcategory is missing, a zero cost, a price that rounds twice (10.496), a
customer with no prefix, a sale to an unknown customer and returns that tie
with sales on date and product.
"""

from __future__ import annotations

from decimal import Decimal

from pedalytics import schemas


def _rows(schema, values):
    names = [f.name for f in schema.fields]
    out = []
    for v in values:
        row = {n: None for n in names}
        row.update(v)
        out.append(tuple(row[n] for n in names))
    return out


def edge_tables(spark):
    def df(name, values):
        schema = schemas.RAW_SCHEMAS[name]
        return spark.createDataFrame(_rows(schema, values), schema)

    D = Decimal
    return {
        "product_categories": df("product_categories", [
            {"ProductCategoryKey": 1, "CategoryName": "Alpha"},
            {"ProductCategoryKey": 2, "CategoryName": "Beta"},
            {"ProductCategoryKey": 3, "CategoryName": "Idle"},
        ]),
        "product_subcategories": df("product_subcategories", [
            {"ProductSubcategoryKey": 10, "SubcategoryName": "A-one", "ProductCategoryKey": 1},
            {"ProductSubcategoryKey": 20, "SubcategoryName": "B-one", "ProductCategoryKey": 2},
            {"ProductSubcategoryKey": 30, "SubcategoryName": "I-one", "ProductCategoryKey": 3},
        ]),
        "products": df("products", [
            {"ProductKey": 100, "ProductSubcategoryKey": 10, "ProductName": "Trail-1 Red, 40", "ProductCost": D("6"), "ProductPrice": D("10.496")},
            {"ProductKey": 101, "ProductSubcategoryKey": 10, "ProductName": "Trail-1 Blue, 42", "ProductCost": D("12"), "ProductPrice": D("20")},
            {"ProductKey": 200, "ProductSubcategoryKey": 20, "ProductName": "Solo", "ProductCost": D("0"), "ProductPrice": D("5")},
            {"ProductKey": 300, "ProductSubcategoryKey": 30, "ProductName": "Shelf item", "ProductCost": D("1"), "ProductPrice": D("2")},
            {"ProductKey": 400, "ProductSubcategoryKey": 99, "ProductName": "Orphan part", "ProductCost": D("1"), "ProductPrice": D("3")},
        ]),
        "customers": df("customers", [
            {"CustomerKey": 1, "Prefix": "MS.", "FirstName": "ANA", "LastName": "ROY"},
            {"CustomerKey": 2, "Prefix": None, "FirstName": "BO", "LastName": "LIN"},
            {"CustomerKey": 3, "Prefix": "MR.", "FirstName": "CY", "LastName": "ODE"},
        ]),
        "order_lines": df("order_lines", [
            {"OrderDate": "1/4/2015", "OrderNumber": "SO1", "ProductKey": 100, "CustomerKey": 1, "OrderLineItem": 1, "OrderQuantity": 1},
            {"OrderDate": "1/4/2015", "OrderNumber": "SO1", "ProductKey": 200, "CustomerKey": 1, "OrderLineItem": 2, "OrderQuantity": 4},
            {"OrderDate": "1/4/2015", "OrderNumber": "SO3", "ProductKey": 200, "CustomerKey": 2, "OrderLineItem": 1, "OrderQuantity": 1},
            {"OrderDate": "2/29/2016", "OrderNumber": "SO2", "ProductKey": 101, "CustomerKey": 1, "OrderLineItem": 1, "OrderQuantity": 3},
            {"OrderDate": "3/1/2016", "OrderNumber": "SO4", "ProductKey": 400, "CustomerKey": 9, "OrderLineItem": 1, "OrderQuantity": 1},
        ]),
        "product_returns": df("product_returns", [
            {"ReturnDate": "1/4/2015", "ProductKey": 200, "ReturnQuantity": 1},
            {"ReturnDate": "3/5/2016", "ProductKey": 200, "ReturnQuantity": 2},
        ]),
    }
