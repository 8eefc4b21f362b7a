"""The product catalog: generation, listing, lookups and catalog reports.

The catalog is a dimension table keyed by ``id``. Request-side tables
(lookups, orders) are aggregated before they meet it, so joins carry one row
per key instead of one row per request.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions.ids import parse_product_id
from shopflow.functions.timefmt import local_day
from shopflow.operators.common import top_n, top_n_per_group
from shopflow.schemas import PRODUCT_FIELDS

# The product service's fixed lists, in the order it cycles through them.
CATEGORIES = ["Electronics", "Accessories", "Home", "Sports", "Fashion"]
BRANDS = ["Acme", "Nova", "Zenith", "Pulse", "Orion", "Vertex", "Atlas", "Luna"]


def _rating(id_col: Column) -> Column:
    return ((F.lit(30) + (id_col * 13) % 20) / F.lit(10.0)).cast("double")


def _description(id_col: Column, category: Column) -> Column:
    return F.concat(F.lit("Sample "), F.lower(category), F.lit(" product number "),
                    id_col.cast("string"), F.lit("."))


def catalog_generate(spark: SparkSession, n: int = 500) -> DataFrame:
    """The product service's built-in catalog: products 1..n derived from the id."""
    i = F.col("id")
    cats = F.array(*[F.lit(c) for c in CATEGORIES])
    brands = F.array(*[F.lit(b) for b in BRANDS])
    category = F.element_at(cats, ((i - 1) % len(CATEGORIES) + 1).cast("int"))
    return spark.range(1, n + 1).select(
        i.alias("id"),
        F.concat(category, F.lit(" Item "), i.cast("string")).alias("name"),
        (F.lit(20) + (i * 17) % 980).alias("price"),
        category.alias("category"),
        F.element_at(brands, ((i - 1) % len(BRANDS) + 1).cast("int")).alias("brand"),
        (F.lit(5) + (i * 11) % 95).alias("stock"),
        _rating(i).alias("rating"),
        _description(i, category).alias("description"),
    )


def catalog_import_parts(part: DataFrame) -> DataFrame:
    """A stand-in catalog from the shared ``part`` table."""
    i = F.col("p_partkey").cast("bigint")
    return part.select(
        i.alias("id"),
        F.col("p_name").alias("name"),
        F.round(F.col("p_retailprice") * 100, 0).cast("bigint").alias("price"),
        F.col("p_type").alias("category"),
        F.col("p_brand").alias("brand"),
        F.col("p_size").cast("bigint").alias("stock"),
        _rating(i).alias("rating"),
        _description(i, F.col("p_type")).alias("description"),
    )


def catalog_browse(products: DataFrame, category: str | None = None) -> DataFrame:
    """All products, or those whose category equals ``category`` exactly.

    ``None`` and ``""`` mean no filter, as in the listing endpoint. The test is
    decided while building the plan, and the equality reaches the Parquet scan.
    """
    listing = products.select(*PRODUCT_FIELDS)
    if not category:
        return listing
    return listing.where(F.col("category") == F.lit(category))


def product_get(spark: SparkSession, products: DataFrame, product_id: int) -> DataFrame:
    """Exactly one row for ``product_id``: the product, or ``error = 'Not found'``."""
    key = spark.range(1).select(F.lit(product_id).cast("bigint").alias("requested_id"))
    match = products.where(F.col("id") == F.lit(product_id)).select(*PRODUCT_FIELDS).limit(1)
    joined = key.join(match, key["requested_id"] == match["id"], "left")
    found = F.col("id").isNotNull()
    return joined.select(
        "requested_id",
        found.alias("found"),
        F.when(~found, F.lit("Not found")).alias("error"),
        *PRODUCT_FIELDS,
    )


def resolve_lookups(lookups: DataFrame) -> DataFrame:
    """Lookups with their parsed ``product_id`` (null when the id is invalid)."""
    return lookups.withColumn("product_id", parse_product_id(F.col("raw_id")))


def product_lookup_batch(lookups: DataFrame, products: DataFrame) -> DataFrame:
    """Every lookup, classified found / not_found / invalid_id, with name and price.

    One row out per row in. The join is a left equi-join on the parsed id;
    Catalyst broadcasts the catalog only when its measured size allows, and
    adaptive execution splits the partition of a hot id.
    """
    resolved = resolve_lookups(lookups)
    catalog = products.select(F.col("id").alias("_pid"), "name", "price")
    joined = resolved.join(catalog, resolved["product_id"] == catalog["_pid"], "left")
    outcome = (F.when(F.col("product_id").isNull(), "invalid_id")
               .when(F.col("_pid").isNotNull(), "found").otherwise("not_found"))
    return joined.select("request_id", "raw_id", "product_id", outcome.alias("outcome"), "name", "price")


def _lookup_counts(lookups: DataFrame, products: DataFrame, by_day: bool) -> DataFrame:
    """Lookup counts per (day,) product_id and outcome, aggregated before the join."""
    keys = ["day", "product_id"] if by_day else ["product_id"]
    resolved = resolve_lookups(lookups)
    if by_day:
        resolved = resolved.withColumn("day", local_day(F.col("ts")))
    counts = resolved.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    ids = products.select(F.col("id").alias("_pid"), "name")
    joined = counts.join(ids, counts["product_id"] == ids["_pid"], "left")
    outcome = (F.when(F.col("product_id").isNull(), "invalid_id")
               .when(F.col("_pid").isNotNull(), "found").otherwise("not_found"))
    return joined.withColumn("outcome", outcome)


def lookup_outcomes_daily(lookups: DataFrame, products: DataFrame) -> DataFrame:
    """Lookups per day and outcome, repeats included."""
    counts = _lookup_counts(lookups, products, by_day=True)
    return counts.groupBy("day", "outcome").agg(F.sum("n").cast("bigint").alias("n_requests"))


def most_looked_up_products(lookups: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products found most often by id, ranked 1..n."""
    counts = _lookup_counts(lookups, products, by_day=False).where(F.col("outcome") == "found")
    ranked = top_n(counts.select("product_id", "name", F.col("n").alias("n_lookups")),
                   [F.col("n_lookups").desc(), F.col("product_id").asc()], n)
    return ranked.select(F.col("rank").cast("int"), "product_id", "name", "n_lookups")


def catalog_total_price(products: DataFrame) -> DataFrame:
    """One row: the sum of all prices, a null price counting as 0; 0 when empty."""
    return products.agg(F.coalesce(F.sum("price"), F.lit(0)).cast("bigint").alias("total_price"))


def catalog_count(products: DataFrame) -> DataFrame:
    """One row: the number of product rows."""
    return products.agg(F.count(F.lit(1)).alias("total_products"))


def catalog_summary(products: DataFrame) -> DataFrame:
    """One row with the two figures every bulk order carries."""
    return products.agg(
        F.count(F.lit(1)).alias("total_products"),
        F.coalesce(F.sum("price"), F.lit(0)).cast("bigint").alias("total_price"),
    )


def product_struct() -> Column:
    return F.struct(*[F.col(c) for c in PRODUCT_FIELDS])


def catalog_snapshot(products: DataFrame) -> DataFrame:
    """One row: every product, in ascending id order, as one array.

    The array is a single value: it is bounded by the catalog's size, not by
    request volume, but it cannot be split or spilled.
    """
    return products.agg(
        F.coalesce(F.sort_array(F.collect_list(product_struct())),
                   F.array().cast("array<" + _product_ddl() + ">")).alias("products")
    )


def _product_ddl() -> str:
    return ("struct<id:bigint,name:string,price:bigint,category:string,brand:string,"
            "stock:bigint,rating:double,description:string>")


def catalog_category_stats(products: DataFrame) -> DataFrame:
    """Per category as stored: counts, price range and total, stock and mean rating."""
    return products.groupBy("category").agg(
        F.count(F.lit(1)).alias("n_products"),
        F.count("price").alias("n_priced"),
        F.coalesce(F.sum("price"), F.lit(0)).cast("bigint").alias("sum_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.coalesce(F.sum("stock"), F.lit(0)).cast("bigint").alias("total_stock"),
        F.avg("rating").alias("avg_rating"),
    )


def catalog_brand_category_counts(products: DataFrame) -> DataFrame:
    """Counts per (brand, category), per brand, per category and overall.

    A cube; ``grouping()`` flags mark the totals, so a null brand stays apart
    from the brand total.
    """
    return products.cube("brand", "category").agg(
        F.grouping("brand").cast("boolean").alias("brand_is_total"),
        F.grouping("category").cast("boolean").alias("category_is_total"),
        F.count(F.lit(1)).alias("n_products"),
    ).select("brand", "category", "brand_is_total", "category_is_total", "n_products")


def catalog_quality_report(products: DataFrame) -> DataFrame:
    """One row counting missing fields, zero prices, off-list categories and long names."""
    def count_if(cond: Column) -> Column:
        return F.count(F.when(cond, F.lit(1)))

    return products.agg(
        F.count(F.lit(1)).alias("n_products"),
        count_if(F.col("price").isNull()).alias("null_price"),
        count_if(F.col("price") == 0).alias("zero_price"),
        count_if(F.col("category").isNull()).alias("null_category"),
        count_if(F.col("category").isNotNull() & ~F.col("category").isin(*CATEGORIES)).alias("off_category"),
        count_if(F.col("brand").isNull()).alias("null_brand"),
        count_if(F.col("stock").isNull()).alias("null_stock"),
        count_if(F.col("rating").isNull()).alias("null_rating"),
        count_if(F.col("description").isNull()).alias("null_description"),
        count_if(F.char_length("name") > 200).alias("long_name"),
    )


def top_rated_products_per_category(products: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best-rated products of each category (rating desc, then id)."""
    rated = products.where(F.col("rating").isNotNull() & F.col("category").isNotNull())
    ranked = top_n_per_group(rated.select("category", "id", "name", "rating"), ["category"],
                             [F.col("rating").desc(), F.col("id").asc()], k, salt_col="id")
    return ranked.select("category", F.col("rank").cast("int"), "id", "name", "rating")


# Reference SQL (DuckDB dialect, tables as views under their own names) stating
# what queries of this module return; the tests compare the jobs with it.

_KNOWN = ", ".join(f"'{c}'" for c in CATEGORIES)

# A raw id is valid when, after trimming ASCII spaces, it is an optional sign
# and ASCII digits that fit a BIGINT.
_PARSED_ID = """
  CASE WHEN regexp_matches(regexp_replace(raw_id, '^ +| +$', '', 'g'), '^[+-]?[0-9]+$')
       THEN TRY_CAST(regexp_replace(raw_id, '^ +| +$', '', 'g') AS BIGINT) END
"""

CATALOG_BROWSE_ALL_SQL = "SELECT * FROM products"

CATALOG_TOTAL_PRICE_SQL = "SELECT CAST(COALESCE(SUM(price), 0) AS BIGINT) AS total_price FROM products"

CATALOG_COUNT_SQL = "SELECT COUNT(*) AS total_products FROM products"

CATALOG_CATEGORY_STATS_SQL = """
SELECT category, COUNT(*) AS n_products, COUNT(price) AS n_priced,
       CAST(COALESCE(SUM(price), 0) AS BIGINT) AS sum_price, MIN(price) AS min_price, MAX(price) AS max_price,
       CAST(COALESCE(SUM(stock), 0) AS BIGINT) AS total_stock, AVG(rating) AS avg_rating
FROM products GROUP BY category
"""

CATALOG_BRAND_CATEGORY_COUNTS_SQL = """
SELECT brand, category, false AS brand_is_total, false AS category_is_total, COUNT(*) AS n_products
FROM products GROUP BY brand, category
UNION ALL SELECT brand, NULL, false, true, COUNT(*) FROM products GROUP BY brand
UNION ALL SELECT NULL, category, true, false, COUNT(*) FROM products GROUP BY category
UNION ALL SELECT NULL, NULL, true, true, COUNT(*) FROM products
"""

CATALOG_QUALITY_REPORT_SQL = f"""
SELECT COUNT(*) AS n_products,
       COUNT(*) FILTER (WHERE price IS NULL) AS null_price,
       COUNT(*) FILTER (WHERE price = 0) AS zero_price,
       COUNT(*) FILTER (WHERE category IS NULL) AS null_category,
       COUNT(*) FILTER (WHERE category IS NOT NULL AND category NOT IN ({_KNOWN})) AS off_category,
       COUNT(*) FILTER (WHERE brand IS NULL) AS null_brand,
       COUNT(*) FILTER (WHERE stock IS NULL) AS null_stock,
       COUNT(*) FILTER (WHERE rating IS NULL) AS null_rating,
       COUNT(*) FILTER (WHERE description IS NULL) AS null_description,
       COUNT(*) FILTER (WHERE length(name) > 200) AS long_name
FROM products
"""

CATALOG_IMPORT_PARTS_SQL = """
SELECT CAST(p_partkey AS BIGINT) AS id, p_name AS name,
       CAST(round(p_retailprice * 100) AS BIGINT) AS price, p_type AS category, p_brand AS brand,
       CAST(p_size AS BIGINT) AS stock, (30 + (p_partkey * 13) % 20) / 10.0 AS rating,
       CASE WHEN p_type IS NOT NULL
            THEN 'Sample ' || lower(p_type) || ' product number ' || CAST(p_partkey AS VARCHAR) || '.' END
         AS description
FROM part
"""

PRODUCT_LOOKUP_BATCH_SQL = f"""
WITH l AS (SELECT request_id, raw_id, {_PARSED_ID} AS product_id FROM lookups)
SELECT l.request_id, l.raw_id, l.product_id,
       CASE WHEN l.product_id IS NULL THEN 'invalid_id' WHEN p.id IS NOT NULL THEN 'found' ELSE 'not_found' END
         AS outcome,
       p.name, p.price
FROM l LEFT JOIN products p ON p.id = l.product_id
"""

LOOKUP_OUTCOMES_DAILY_SQL = f"""
WITH l AS (SELECT CAST(ts AS DATE) AS day, {_PARSED_ID} AS product_id FROM lookups)
SELECT day, CASE WHEN l.product_id IS NULL THEN 'invalid_id' WHEN p.id IS NOT NULL THEN 'found'
                 ELSE 'not_found' END AS outcome, COUNT(*) AS n_requests
FROM l LEFT JOIN products p ON p.id = l.product_id GROUP BY 1, 2
"""

MOST_LOOKED_UP_PRODUCTS_SQL = f"""
WITH l AS (SELECT {_PARSED_ID} AS product_id FROM lookups),
c AS (SELECT p.id AS product_id, p.name, COUNT(*) AS n_lookups
      FROM l JOIN products p ON p.id = l.product_id GROUP BY p.id, p.name)
SELECT CAST(row_number() OVER (ORDER BY n_lookups DESC, product_id) AS INTEGER) AS rank, product_id, name, n_lookups
FROM c ORDER BY n_lookups DESC, product_id LIMIT 10
"""

TOP_RATED_PRODUCTS_PER_CATEGORY_SQL = """
SELECT category, CAST(rank AS INTEGER) AS rank, id, name, rating FROM (
  SELECT category, id, name, rating,
         row_number() OVER (PARTITION BY category ORDER BY rating DESC, id) AS rank
  FROM products WHERE rating IS NOT NULL AND category IS NOT NULL) WHERE rank <= 10
"""

PRODUCT_GET_7_SQL = """
SELECT 7::BIGINT AS requested_id, p.id IS NOT NULL AS found, CASE WHEN p.id IS NULL THEN 'Not found' END AS error,
       p.id, p.name, p.price, p.category, p.brand, p.stock, p.rating, p.description
FROM (SELECT 1) k LEFT JOIN products p ON p.id = 7
"""

CATALOG_LOAD_SQL = "SELECT id, name, price, category, brand, stock, rating, description FROM products"
