"""Gold layer: the customer and product dimensions and the sales fact.

Dimensions are numbered with dense surrogate keys through a range-partitioned numbering (no
single-partition window). Their exact row counts come out of the numbering, so the fact's lookups
know whether a dimension is small enough to broadcast without running another job; larger
dimensions are joined by a salted shuffle join that spreads hot product and customer keys.

Business keys are compared after dropping trailing spaces and upper-casing both sides, so `'x1 '`
in a sales line finds product `'X1'`. Unmatched lines keep NULL keys: no sale is lost.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velostar.functions import first_known, join_key
from velostar.operators import Keyed, lookup_join, shared_dir, with_surrogate_key
from velostar.operators.joins import broadcast_limit
from velostar.plans.silver import (
    SILVER_CATEGORIES_SQL,
    SILVER_CUSTOMERS_SQL,
    SILVER_DEMOGRAPHICS_SQL,
    SILVER_LOCATIONS_SQL,
    SILVER_PRODUCTS_SQL,
    SILVER_SALES_SQL,
    Silver,
)

CUSTOMER_COLUMNS = [
    "customer_key",
    "customer_id",
    "customer_number",
    "first_name",
    "last_name",
    "country",
    "marital_status",
    "gender",
    "birthdate",
    "create_date",
]

PRODUCT_COLUMNS = [
    "product_key",
    "product_id",
    "product_number",
    "product_name",
    "category_id",
    "category",
    "subcategory",
    "maintenance",
    "cost",
    "product_line",
    "start_date",
]

FACT_COLUMNS = [
    "order_number",
    "product_key",
    "customer_key",
    "order_date",
    "shipping_date",
    "due_date",
    "sales_amount",
    "quantity",
    "price",
]


SURROGATE_KEYS = ("product_key", "customer_key")

KEYS_SENT = 6
"""Keys to look up are sent to every task up to this many times the session's broadcast limit: it spares a shuffle of all sales."""


def customer_rows(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Customers with ERP birth date, gender and country, without surrogate keys.

    Every ERP row whose id matches the customer key joins, so a repeated ERP id repeats the
    customer. CRM gender wins unless it is `n/a`; then ERP gender; then `n/a`.
    """
    c = customers.select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("cst_marital_status").alias("marital_status"),
        F.col("cst_gndr").alias("crm_gender"),
        F.col("cst_create_date").alias("create_date"),
        join_key("cst_key").alias("_cust_join"),
    )
    d = demographics.select(
        join_key("cid").alias("_demo_join"), F.col("bdate").alias("birthdate"), F.col("gen").alias("erp_gender")
    )
    l = locations.select(join_key("cid").alias("_loc_join"), F.col("cntry").alias("country"))
    joined = lookup_join(c, d, "_cust_join", "_demo_join")
    joined = lookup_join(joined, l, "_cust_join", "_loc_join")
    return joined.select(
        "customer_id",
        "customer_number",
        "first_name",
        "last_name",
        "country",
        "marital_status",
        first_known(["crm_gender", "erp_gender"]).alias("gender"),
        "birthdate",
        "create_date",
    )


def dim_customers(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> Keyed:
    """The rows of `customer_rows`, numbered by customer id."""
    rows = customer_rows(customers, demographics, locations)
    order = [F.col("customer_id").asc_nulls_first()] + [
        F.col(c).asc_nulls_first()
        for c in ["customer_number", "first_name", "last_name", "country", "marital_status", "gender", "birthdate", "create_date"]
    ]
    keyed = with_surrogate_key(rows, "customer_key", order)
    return Keyed(keyed.df.select(*CUSTOMER_COLUMNS), keyed.rows)


def product_rows(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Open product versions with their category, without surrogate keys."""
    p = products.filter(F.col("prd_end_dt").isNull()).select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        F.col("prd_cost").alias("cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("start_date"),
        join_key("cat_id").alias("_prd_cat_join"),
    )
    g = categories.select(
        join_key("id").alias("_cat_join"),
        F.col("cat").alias("category"),
        F.col("subcat").alias("subcategory"),
        "maintenance",
    )
    return lookup_join(p, g, "_prd_cat_join", "_cat_join").select(*PRODUCT_COLUMNS[1:])


def dim_products(products: DataFrame, categories: DataFrame) -> Keyed:
    """The rows of `product_rows`, numbered by start date, product number and id."""
    order = [F.col(c).asc_nulls_first() for c in ["start_date", "product_number", "product_id"]] + [
        F.col(c).asc_nulls_first()
        for c in ["product_name", "category_id", "category", "subcategory", "maintenance", "cost", "product_line"]
    ]
    keyed = with_surrogate_key(product_rows(products, categories), "product_key", order)
    return Keyed(keyed.df.select(*PRODUCT_COLUMNS), keyed.rows)


def repeated_keys(dim: Keyed, key: Column) -> Keyed:
    """The business `key` of the dimension rows that share it with others, once per row."""
    keys = dim.df.select(key.alias("_repeated"))
    several = keys.groupBy("_repeated").agg(F.count(F.lit(1)).alias("_rows")).filter("_rows > 1 AND _repeated IS NOT NULL")
    shared_dir(keys.sparkSession)
    rows = keys.join(several.select("_repeated"), "_repeated", "left_semi").checkpoint()
    return Keyed(rows, rows.count())


def _lookups(products: Keyed, customers: Keyed) -> dict[str, tuple[Keyed, Column, str]]:
    """Per surrogate key its dimension, the business key there, and the column of the order lines that holds it."""
    return {
        "product_key": (products, join_key("product_number"), "_sale_prd_join"),
        "customer_key": (customers, F.col("customer_id"), "_sale_cust_join"),
    }


def fact_sales(sales: DataFrame, products: Keyed, customers: Keyed, keys: Sequence[str] = SURROGATE_KEYS) -> DataFrame:
    """Silver order lines with business keys replaced by the dimensions' surrogate keys.

    The fact links to every current product row with the line's product number, so a number with
    two open versions doubles its lines, as the dimension defines it.

    Only the surrogate keys named in `keys` are looked up. The rows are the same without the others: of their
    dimensions only the rows that repeat lines are joined, which are few, so the sales need not be shuffled.
    """
    return fact_lines(sales, products, customers, keys).select(*[c for c in FACT_COLUMNS if c in keys or c not in SURROGATE_KEYS])


def fact_lines(sales: DataFrame, products: Keyed, customers: Keyed, keys: Sequence[str], left_out: str | None = None) -> DataFrame:
    """The rows of `fact_sales` with the business keys of their lines; the dimension of the key `left_out` repeats none."""
    s = sales.select(
        F.col("sls_ord_num").alias("order_number"),
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
        join_key("sls_prd_key").alias("_sale_prd_join"),
        F.col("sls_cust_id").alias("_sale_cust_join"),
    )
    joined, limit = s, KEYS_SENT * broadcast_limit(s)
    for key, (dim, business_key, line_key) in _lookups(products, customers).items():
        if key == left_out:
            continue
        if key in keys:
            rows, count = dim.df.select(key, business_key.alias(f"_{key}_join")), dim.rows
        else:
            repeated = repeated_keys(dim, business_key)
            rows, count = repeated.df.withColumnRenamed("_repeated", f"_{key}_join"), repeated.rows
        if count or key in keys:
            joined = lookup_join(joined, rows, line_key, f"_{key}_join", dim_rows=count, max_broadcast_bytes=limit)
    return joined


@dataclass(frozen=True)
class Star:
    """The gold star schema: two numbered dimensions and the sales fact.

    `lines` are the silver order lines of a fact that is not stored.
    """

    customers: Keyed
    products: Keyed
    sales: DataFrame
    lines: DataFrame | None = None

    @property
    def dim_customers(self) -> DataFrame:
        return self.customers.df

    @property
    def dim_products(self) -> DataFrame:
        return self.products.df

    @property
    def fact_sales(self) -> DataFrame:
        return self.sales

    def sales_by(self, *keys: str) -> DataFrame:
        """The rows of the sales fact, of whose surrogate keys only `keys` are needed."""
        return self.sales if self.lines is None else fact_sales(self.lines, self.products, self.customers, keys)

    def totals_by(self, key: str, **totals: Column) -> DataFrame:
        """The `totals` (sums or counts over the rows of the sales fact) per surrogate `key`.

        Sales are added up by the dimension's business key first, so that only one row for each is looked up.
        """
        measures = [total.alias(name) for name, total in totals.items()]
        if self.lines is None:
            return self.sales.groupBy(key).agg(*measures)
        lines = fact_lines(self.lines, self.products, self.customers, keys=(), left_out=key)
        dim, business_key, line_key = _lookups(self.products, self.customers)[key]
        rows = dim.df.select(key, business_key.alias("_business_key"))
        found = lookup_join(lines.groupBy(line_key).agg(*measures), rows, line_key, "_business_key", dim_rows=dim.rows, spread_hot_keys=False)
        return found.groupBy(key).agg(*[F.sum(name).alias(name) for name in totals])

    def buyers(self) -> DataFrame:
        """`product_key` and `customer_key` of every product and customer with a dated sale of it, once each.

        Of sales whose keys are not stored, each product and customer id is looked up once, not every line.
        """
        if self.lines is None:
            dated = self.sales.filter("order_date IS NOT NULL AND customer_key IS NOT NULL")
            return dated.select("product_key", "customer_key").distinct()
        dated = self.lines.filter("sls_order_dt IS NOT NULL AND sls_cust_id IS NOT NULL")
        lines = fact_lines(dated, self.products, self.customers, ("product_key",), left_out="customer_key")
        pairs, limit = lines.select("product_key", "_sale_cust_join").distinct(), KEYS_SENT * broadcast_limit(dated)
        keys = self.customers.df.select("customer_key", "customer_id")
        found = lookup_join(
            pairs, keys, "_sale_cust_join", "customer_id", dim_rows=self.customers.rows, max_broadcast_bytes=limit, spread_hot_keys=False
        )
        return found.filter("customer_key IS NOT NULL").select("product_key", "customer_key")

    def release(self) -> None:
        """Free the persisted dimension numbering once results built on the star are done."""
        self.customers.release()
        self.products.release()


def build_star(silver: Silver) -> Star:
    """Build both dimensions, then the fact from those same dimension rows."""
    customers = dim_customers(silver.crm_cust_info, silver.erp_cust_az12, silver.erp_loc_a101)
    products = dim_products(silver.crm_prd_info, silver.erp_px_cat_g1v2)
    return Star(customers, products, fact_sales(silver.crm_sales_details, products, customers), silver.crm_sales_details)


# Reference SQL of the star over the bronze tables: the silver rules as CTEs, then the dimensions.
DIM_CUSTOMERS_SQL = """
SELECT row_number() OVER (
           ORDER BY customer_id ASC NULLS FIRST, customer_number ASC NULLS FIRST, first_name ASC NULLS FIRST,
                    last_name ASC NULLS FIRST, country ASC NULLS FIRST, marital_status ASC NULLS FIRST,
                    gender ASC NULLS FIRST, birthdate ASC NULLS FIRST, create_date ASC NULLS FIRST
       ) AS customer_key, *
FROM (
    SELECT c.cst_id AS customer_id, c.cst_key AS customer_number, c.cst_firstname AS first_name,
           c.cst_lastname AS last_name, l.cntry AS country, c.cst_marital_status AS marital_status,
           coalesce(nullif(c.cst_gndr, 'n/a'), d.gen, 'n/a') AS gender, d.bdate AS birthdate,
           c.cst_create_date AS create_date
    FROM silver_customers c
    LEFT JOIN silver_demographics d ON upper(rtrim(d.cid, ' ')) = upper(rtrim(c.cst_key, ' '))
    LEFT JOIN silver_locations l ON upper(rtrim(l.cid, ' ')) = upper(rtrim(c.cst_key, ' '))
) rows_
"""

DIM_PRODUCTS_SQL = """
SELECT row_number() OVER (
           ORDER BY start_date ASC NULLS FIRST, product_number ASC NULLS FIRST, product_id ASC NULLS FIRST,
                    product_name ASC NULLS FIRST, category_id ASC NULLS FIRST, category ASC NULLS FIRST,
                    subcategory ASC NULLS FIRST, maintenance ASC NULLS FIRST, cost ASC NULLS FIRST,
                    product_line ASC NULLS FIRST
       ) AS product_key, *
FROM (
    SELECT p.prd_id AS product_id, p.prd_key AS product_number, p.prd_nm AS product_name,
           p.cat_id AS category_id, g.cat AS category, g.subcat AS subcategory, g.maintenance,
           p.prd_cost AS cost, p.prd_line AS product_line, p.prd_start_dt AS start_date
    FROM silver_products p
    LEFT JOIN silver_categories g ON upper(rtrim(g.id, ' ')) = upper(rtrim(p.cat_id, ' '))
    WHERE p.prd_end_dt IS NULL
) rows_
"""

FACT_SALES_SQL = """
SELECT s.sls_ord_num AS order_number, p.product_key, c.customer_key, s.sls_order_dt AS order_date,
       s.sls_ship_dt AS shipping_date, s.sls_due_dt AS due_date, s.sls_sales AS sales_amount,
       s.sls_quantity AS quantity, s.sls_price AS price
FROM silver_sales s
LEFT JOIN dim_products p ON upper(rtrim(p.product_number, ' ')) = upper(rtrim(s.sls_prd_key, ' '))
LEFT JOIN dim_customers c ON c.customer_id = s.sls_cust_id
"""


def _cte(name: str, sql: str) -> str:
    return f"{name} AS ({sql})"


# The whole chain bronze -> silver -> star as one WITH list, shared by the queries' reference SQL.
STAR_CTES_SQL = ",\n".join(
    [
        _cte("silver_customers", SILVER_CUSTOMERS_SQL),
        _cte("silver_products", SILVER_PRODUCTS_SQL),
        _cte("silver_sales", SILVER_SALES_SQL),
        _cte("silver_demographics", SILVER_DEMOGRAPHICS_SQL),
        _cte("silver_locations", SILVER_LOCATIONS_SQL),
        _cte("silver_categories", SILVER_CATEGORIES_SQL),
        _cte("dim_customers", DIM_CUSTOMERS_SQL),
        _cte("dim_products", DIM_PRODUCTS_SQL),
        _cte("fact_sales", FACT_SALES_SQL),
    ]
)


def over_star(select_sql: str) -> str:
    """Reference SQL of a query over the star, given as a final SELECT over its CTE names."""
    return "WITH " + STAR_CTES_SQL + "\n" + select_sql
