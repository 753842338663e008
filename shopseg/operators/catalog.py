"""Item catalogue: brand-family keys per sold item and merged Chinese family names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopseg.config import IMPORT_MARKER, IMPORT_STOP_SUFFIXES, MEAT_SUFFIXES
from shopseg.functions.text import strip_bracketed
from shopseg.operators.joins import fixed_broadcast

CATALOG_COLUMNS = (
    "item_id", "item_brand", "item_desc", "family_code", "family_chn_name", "brand_family", "brand_", "brand_family_",
)


def family_names(families: DataFrame) -> DataFrame:
    """One Chinese name per family code from the family dictionary (copies collapse)."""
    return families.select("family_code", "family_chn_name").filter(F.col("family_code").isNotNull()).distinct()


def sold_items(lines: DataFrame, families: DataFrame) -> DataFrame:
    """Distinct sold items with a description and a family code, with the family name.

    The grouping runs before the join: per partition it collapses millions of lines
    to the items they carry, so only the item list is shuffled. The filter on its count keeps
    every item, but stops Spark from dropping the grouping where a later one does not need it:
    brands would then be inferred by sorting all lines.
    """
    items = (
        lines.filter(F.col("item_desc").isNotNull() & F.col("family_code").isNotNull())
        .groupBy("item_id", "item_brand", "item_desc", "family_code")
        .agg(F.count(F.lit(1)).alias("_lines"))
        .filter(F.col("_lines") > 0)
    )
    return items.join(fixed_broadcast(family_names(families)), "family_code", "left").select(
        "item_id", "item_brand", "item_desc", "family_code", "family_chn_name"
    )


def infer_brand(catalog: DataFrame) -> DataFrame:
    """Brand guessed from the shared start of descriptions within a family.

    Items are grouped by family and the first two characters of the description. When
    every description of the group has at least three characters and they share the
    first three, those three are the brand; otherwise the first two are.
    Returns one row per (family_code, prefix2).
    """
    desc = F.col("item_desc")
    return (
        catalog.select("family_code", "item_desc")
        .withColumns({"prefix2": F.substring(desc, 1, 2), "prefix3": F.substring(desc, 1, 3)})
        .groupBy("family_code", "prefix2")
        .agg(
            F.min(F.length(desc)).alias("_shortest"),
            F.min("prefix3").alias("_lo"),
            F.max("prefix3").alias("_hi"),
        )
        .select(
            "family_code",
            "prefix2",
            F.when((F.col("_shortest") >= 3) & (F.col("_lo") == F.col("_hi")), F.col("_lo"))
            .otherwise(F.col("prefix2"))
            .alias("brand_"),
        )
    )


def brand_family_keys(catalog: DataFrame, brands: DataFrame) -> DataFrame:
    """Adds ``brand_family`` (declared brand) and ``brand_family_`` (declared or inferred)."""
    brand = F.col("item_brand")
    declared_or_inferred = F.when(brand.isNull() | (brand == ""), F.col("brand_")).otherwise(brand)
    return (
        catalog.withColumn("prefix2", F.substring("item_desc", 1, 2))
        .join(brands, ["family_code", "prefix2"], "left")
        .withColumns(
            {
                "brand_family": F.concat(brand, F.lit("_"), F.col("family_chn_name")),
                "brand_family_": F.concat(declared_or_inferred, F.lit("_"), F.col("family_chn_name")),
            }
        )
        .select(*CATALOG_COLUMNS)
    )


def item_catalog(lines: DataFrame, families: DataFrame) -> DataFrame:
    """Catalogue of sold items with Chinese family names and brand-family tokens."""
    base = sold_items(lines, families)
    return brand_family_keys(base, infer_brand(base))


def sold_families(families: DataFrame, lines: DataFrame, departments: DataFrame) -> DataFrame:
    """Families that sold, with their Chinese name and current Chinese department name."""
    sold = lines.select("family_code", "dept_code").distinct()
    depts = fixed_broadcast(departments.select(F.col("dept_cd").alias("dept_code"), "dept_nm_lcl"))
    return (
        families.select("family_code", "family_chn_name")
        .join(sold.join(depts, "dept_code"), "family_code")
        .select("family_code", "family_chn_name", "dept_nm_lcl")
        .distinct()
    )


def import_suffix_rules(families: DataFrame) -> DataFrame:
    """Merge rules (suffix, department) from family names carrying the imported marker.

    The suffix is what follows the marker in the name without its bracketed remark,
    up to any second marker. Water, food and tea never form a rule; an empty suffix
    does.
    """
    cleaned = strip_bracketed(F.col("family_chn_name"))
    return (
        families.filter(F.col("family_chn_name").contains(IMPORT_MARKER))
        .withColumn("_cleaned", cleaned)
        .filter(F.col("_cleaned").contains(IMPORT_MARKER))
        .select(F.split_part("_cleaned", F.lit(IMPORT_MARKER), F.lit(2)).alias("suffix"), "dept_nm_lcl")
        .filter(~F.col("suffix").isin(*IMPORT_STOP_SUFFIXES))
        .distinct()
    )


def meat_name(cleaned):
    """The meat word a cleaned family name ends with, or NULL."""
    out = None
    for meat in MEAT_SUFFIXES:
        cond = cleaned.endswith(meat)
        out = F.when(cond, F.lit(meat)) if out is None else out.when(cond, F.lit(meat))
    return out


def canonical_family_names(families: DataFrame, rules: DataFrame) -> DataFrame:
    """Merged family name: the meat word, else the longest rule of the department, else the raw name.

    ``families`` are sold families (family_code, family_chn_name, dept_nm_lcl). A rule
    matches when the cleaned name ends with its suffix; an empty suffix matches every
    name of its department.
    """
    fams = families.withColumn("_cleaned", strip_bracketed(F.col("family_chn_name")))
    matched = fams.join(
        fixed_broadcast(rules.withColumnRenamed("dept_nm_lcl", "_rule_dept")),
        (F.col("dept_nm_lcl") == F.col("_rule_dept")) & F.col("_cleaned").endswith(F.col("suffix")),
        "left",
    )
    best = matched.groupBy("family_code", "family_chn_name", "dept_nm_lcl", "_cleaned").agg(
        F.max_by("suffix", F.length("suffix")).alias("_suffix")
    )
    rule_name = F.when(
        F.col("_suffix").isNotNull(), F.concat(F.col("dept_nm_lcl"), F.lit("|"), F.col("_suffix"))
    )
    return best.select(
        "family_code",
        "family_chn_name",
        "dept_nm_lcl",
        F.coalesce(meat_name(F.col("_cleaned")), rule_name, F.col("family_chn_name")).alias("new_family_name"),
    )


def attach_family_name(catalog: DataFrame, canonical: DataFrame) -> DataFrame:
    """Adds ``new_family_name`` by family code; a code sold under two departments
    repeats its catalogue rows once per department."""
    names = fixed_broadcast(canonical.select("family_code", "new_family_name"))
    return catalog.join(names, "family_code", "left").select(*CATALOG_COLUMNS, "new_family_name")
