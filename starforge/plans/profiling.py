"""Profiling and data-quality investigations over the landing and staged feeds.

These jobs answer the questions asked while designing the load: is the act
number alone a key, how inconsistent are contractor attributes, which names
are spelled several ways, which landing rows repeat. All are aggregations or
equi-joins on a blocking key; none compares all pairs of a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions import amounts
from starforge.functions.text import is_blank, title_case
from starforge.operators.audit import TOTAL_TYPE, column_profile, union_all
from starforge.operators.cleansing import clean_names, prefix_strip
from starforge.operators.dimensions import UNKNOWN_KEY, from_a
from starforge.operators.components import connected_components
from starforge.operators.similarity import near_duplicates
from starforge.plans.assignments import warehouse
from starforge.sources.landing import FEED_A, FEED_B, landing_schema_report

MISSING_MARK = "***missing"


def _count():
    return F.count(F.lit(1))


def landing_schema_check(spark: SparkSession, root: str) -> DataFrame:
    """Declared against found column types of both landing feeds."""
    return landing_schema_report(spark, root)


def act_key_profile(spark: SparkSession, root: str) -> DataFrame:
    """Distinct feed A acts under act number alone and under (act number, year)."""
    staged = warehouse(spark, root, lazy=True).staged_values
    pairs = (staged.filter(from_a() & F.col("act_number").isNotNull())
             .select("act_number", "act_year").distinct())
    per_act = pairs.groupBy("act_number").agg(_count().alias("_pairs"))
    totals = per_act.agg(_count().alias("short"), F.coalesce(F.sum("_pairs"), F.lit(0)).alias("long"))
    return totals.select(F.inline(F.array(
        F.struct(F.lit("act_number").alias("candidate"), F.col("short").alias("groups"),
                 F.lit(0).cast("long").alias("extra_groups")),
        F.struct(F.lit("act_number, act_year").alias("candidate"), F.col("long").cast("long").alias("groups"),
                 (F.col("long") - F.col("short")).cast("long").alias("extra_groups")),
    )))


def _contractor_variants(staged: DataFrame) -> DataFrame:
    return (staged.filter(from_a())
            .select("contractor", F.coalesce("vat_number", F.lit(MISSING_MARK)).alias("vat_number"),
                    F.coalesce("tax_code", F.lit(MISSING_MARK)).alias("tax_code"))
            .distinct())


def contractor_variant_profile(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (contractor, VAT, tax code) variants against distinct contractor names."""
    per_name = _contractor_variants(warehouse(spark, root, lazy=True).staged_values).groupBy("contractor").agg(_count().alias("_v"))
    return per_name.agg(
        F.coalesce(F.sum("_v"), F.lit(0)).cast("long").alias("variants"), _count().alias("keys"),
        F.count_if(F.col("_v") > 1).alias("inconsistent_keys"))


def contractor_conflict_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Ordered pairs of differing attribute variants of one contractor, with the surviving values.

    The self-join is an equi-join on the contractor name; adaptive execution
    splits a dominant contractor's partition across tasks.
    """
    wh = warehouse(spark, root, lazy=True)
    variants = _contractor_variants(wh.staged_values).filter(F.col("contractor").isNotNull())
    a = variants.select("contractor", F.col("vat_number").alias("vat_number_a"), F.col("tax_code").alias("tax_code_a"))
    b = variants.select(F.col("contractor").alias("_cb"), F.col("vat_number").alias("vat_number_b"),
                        F.col("tax_code").alias("tax_code_b"))
    pairs = a.join(b, (F.col("contractor") == F.col("_cb"))
                   & ((F.col("vat_number_a") != F.col("vat_number_b")) | (F.col("tax_code_a") != F.col("tax_code_b"))))
    kept = wh.dims["dim_contractor"].filter(F.col("contractor_key") != UNKNOWN_KEY).select(
        F.col("contractor").alias("_ck"), "contractor_key", F.col("vat_number").alias("vat_number_kept"),
        F.col("tax_code").alias("tax_code_kept"))
    return pairs.join(kept, F.col("contractor") == F.col("_ck"), "left").select(
        "contractor", "vat_number_a", "tax_code_a", "vat_number_b", "tax_code_b", "contractor_key",
        "vat_number_kept", "tax_code_kept")


def contractor_conflict_variants(spark: SparkSession, root: str) -> DataFrame:
    """Each variant of a contractor that has two or more, with the variant count and the surviving values.

    States the same conflicts as the pair listing in size linear in the
    variants: a contractor with n variants gives n rows, not n * (n - 1).
    The count is a partial aggregation joined back on the name, so a
    dominant contractor is never gathered into one task.
    """
    wh = warehouse(spark, root, lazy=True)
    variants = _contractor_variants(wh.staged_values).filter(F.col("contractor").isNotNull())
    counts = variants.groupBy(F.col("contractor").alias("_cn")).agg(_count().alias("variants")).filter(
        F.col("variants") >= 2)
    kept = wh.dims["dim_contractor"].filter(F.col("contractor_key") != UNKNOWN_KEY).select(
        F.col("contractor").alias("_ck"), "contractor_key", F.col("vat_number").alias("vat_number_kept"),
        F.col("tax_code").alias("tax_code_kept"))
    return (variants.join(counts, F.col("contractor") == F.col("_cn"))
            .join(kept, F.col("contractor") == F.col("_ck"), "left")
            .select("contractor", "vat_number", "tax_code", "variants", "contractor_key", "vat_number_kept",
                    "tax_code_kept"))


def cross_feed_act_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Acts numbered in both feeds: rows and distinct years per feed, and the year kept."""
    wh = warehouse(spark, root, lazy=True)
    a = from_a()
    acts = wh.staged_values.filter(F.col("act_number").isNotNull()).groupBy("act_number").agg(
        F.count_if(a).alias("rows_a"), F.count_if(~a).alias("rows_b"),
        F.array_sort(F.collect_set(F.when(a, F.col("act_year")))).alias("years_a"),
        F.array_sort(F.collect_set(F.when(~a, F.col("act_year")))).alias("years_b"))
    both = acts.filter((F.col("rows_a") > 0) & (F.col("rows_b") > 0))
    kept = wh.dims["dim_act"].filter(F.col("act_key") != UNKNOWN_KEY).select(
        F.col("act_number").alias("_an"), F.col("act_year").alias("year_kept"))
    return both.join(kept, F.col("act_number") == F.col("_an"), "left").select(
        "act_number", "rows_a", "rows_b", "years_a", "years_b", "year_kept",
        (F.col("years_a") == F.col("years_b")).alias("same_years"))


def act_year_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Act numbers carrying two or more distinct years across both feeds."""
    staged = warehouse(spark, root, lazy=True).staged_values
    acts = staged.filter(F.col("act_number").isNotNull()).groupBy("act_number").agg(
        F.array_sort(F.collect_set("act_year")).alias("years"), _count().alias("rows"),
        (F.max(from_a()).cast("int") + F.max(~from_a()).cast("int")).alias("sources"))
    return acts.filter(F.size("years") >= 2)


def _landing_feeds(spark: SparkSession, root: str) -> list[tuple[DataFrame, str, list[str]]]:
    wh = warehouse(spark, root, lazy=True)
    return [(wh.feed_a.select(*FEED_A.schema.fieldNames()), FEED_A.source_system, FEED_A.schema.fieldNames()),
            (wh.feed_b.select(*FEED_B.schema.fieldNames()), FEED_B.source_system, FEED_B.schema.fieldNames())]


def duplicate_landing_rows(spark: SparkSession, root: str) -> DataFrame:
    """Groups of landing rows identical in every column, with their number of copies."""
    frames = []
    for df, src, cols in _landing_feeds(spark, root):
        groups = df.groupBy(*cols).agg(_count().alias("copies")).filter(F.col("copies") >= 2)
        frames.append(groups.select(F.lit(src).alias("source_system"), "id", "copies"))
    return union_all(frames)


def repeated_ids_with_changes(spark: SparkSession, root: str) -> DataFrame:
    """Record ids delivered with different contents, and the columns that differ."""
    frames = []
    for df, src, cols in _landing_feeds(spark, root):
        versions = df.groupBy(*cols).agg(_count().alias("_copies"))
        aggs = [F.sum("_copies").alias("rows"), _count().alias("versions")]
        others = [c for c in cols if c != "id"]
        for i, c in enumerate(others):
            # A column changed when two non-NULL values differ, or NULL mixes with a value.
            changed = (F.min(c) != F.max(c)) | ((F.count(c) > 0) & (F.count(c) < _count()))
            aggs.append(F.coalesce(changed, F.lit(False)).alias(f"_c{i}"))
        per_id = versions.groupBy("id").agg(*aggs).filter(F.col("versions") >= 2)
        names = F.filter(F.array(*[F.when(F.col(f"_c{i}"), F.lit(c)) for i, c in enumerate(others)]),
                         lambda x: x.isNotNull())
        frames.append(per_id.select(F.lit(src).alias("source_system"), "id", "rows", "versions",
                                    names.alias("changed_columns")))
    return union_all(frames)


def approx_column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows, NULLs and approximate distinct values of every landing column, one scan per feed."""
    return union_all([column_profile(df, {"source_system": src}) for df, src, _ in _landing_feeds(spark, root)])


def amount_parse_check(spark: SparkSession, root: str) -> DataFrame:
    """Missing, malformed, rounded and negative amount texts per feed, and the well-formed total."""
    frames = []
    for df, src, _ in _landing_feeds(spark, root):
        feed = FEED_A if src == FEED_A.source_system else FEED_B
        t = F.col(feed.amount)
        ok = t.isNotNull() & amounts.is_well_formed(t)
        frames.append(df.agg(
            _count().alias("landing_rows"), F.count_if(t.isNull()).alias("null_amounts"),
            F.count_if(t.isNotNull() & ~amounts.is_well_formed(t)).alias("malformed"),
            F.count_if(ok & (amounts.decimals(t) > 2)).alias("rounded"),
            F.count_if(ok & amounts.is_negative_text(t)).alias("negative"),
            F.sum(F.when(ok, t.cast(amounts.AMOUNT_TYPE))).cast(TOTAL_TYPE).alias("total"),
        ).select(F.lit(src).alias("source_system"), "*"))
    return union_all(frames)


NAME_COLUMNS = [("unit", "unit"), ("manager", "manager"), ("contractor", "contractor")]


def name_title_case(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct raw unit, manager and contractor spelling with its title-cased form."""
    raw = []
    for df, _, _ in _landing_feeds(spark, root):
        feed = FEED_A if "importo" in df.columns else FEED_B
        for name, staged_col in NAME_COLUMNS:
            src = feed.columns.get(staged_col)
            if src:
                raw.append(df.select(F.lit(name).alias("column_name"), F.col(src).alias("raw")))
    distinct = union_all(raw).filter(F.col("raw").isNotNull()).distinct()
    return distinct.withColumn("title_cased", title_case("raw"))


def manager_cleansing_trace(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct raw manager spelling per feed traced through every cleansing step."""
    wh = warehouse(spark, root, lazy=True)
    raw = union_all([df.select(F.lit(feed.source_system).alias("source_system"), F.col(feed.manager).alias("raw"))
                     for df, feed in ((wh.feed_a, FEED_A), (wh.feed_b, FEED_B))]).distinct()
    traced = raw.withColumn("title_cased", title_case("raw")).withColumn("excluded", is_blank(F.col("raw")))
    cleaned = clean_names(traced.filter(~F.col("excluded")), "title_cased", wh.aliases, wh.config)
    kept = cleaned.select("source_system", "raw", "title_cased", "excluded", "stripped", "cleaned", "via")
    dropped = traced.filter("excluded").select(
        "source_system", "raw", "title_cased", "excluded", F.lit(None).cast("string").alias("stripped"),
        F.lit(None).cast("string").alias("cleaned"), F.lit(None).cast("string").alias("via"))
    return kept.unionByName(dropped)


def manager_prefix_strip(spark: SparkSession, root: str, ignore_case: bool = True) -> DataFrame:
    """Older title removal: at most one leading title per staged manager name."""
    staged = warehouse(spark, root, lazy=True).staged_values
    names = staged.filter(~is_blank(F.col("manager"))).select("manager").distinct()
    return prefix_strip(names, "manager", ignore_case=ignore_case).select("manager", "stripped")


def unit_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Unit members that differ only in case, outer spaces or apostrophe style."""
    units = warehouse(spark, root, lazy=True).dims["dim_unit"].filter(F.col("unit_key") != UNKNOWN_KEY)
    norm = F.lower(F.replace(F.btrim(F.col("unit"), F.lit(" ")), F.lit("’"), F.lit("'")))
    grouped = units.groupBy(norm.alias("normalized")).agg(
        F.array_sort(F.collect_list("unit")).alias("members"), _count().cast("int").alias("member_count"))
    return grouped.filter(F.col("member_count") >= 2)


def alias_usage(spark: SparkSession, root: str) -> DataFrame:
    """How many originals and fact rows each alias of the correction list corrected."""
    wh = warehouse(spark, root, lazy=True)
    used = wh.manager_cleansing.filter(F.col("via") == "alias").select("manager_original", "alias_used")
    per_original = wh.fact.groupBy("manager").agg(_count().alias("_rows"))
    hits = used.join(per_original, F.col("manager_original") == F.col("manager"), "left").groupBy("alias_used").agg(
        _count().alias("originals"), F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("fact_rows"))
    return wh.aliases.join(hits, F.lower(F.col("alias")) == F.lower(F.col("alias_used")), "left").select(
        "alias", "canonical", F.coalesce("originals", F.lit(0)).cast("long").alias("originals"),
        F.coalesce("fact_rows", F.lit(0)).cast("long").alias("fact_rows"))


def _manager_names(spark: SparkSession, root: str) -> DataFrame:
    members = warehouse(spark, root, lazy=True).dims["dim_manager"]
    return members.filter((F.col("manager_key") != UNKNOWN_KEY) & (F.col("manager") != "")).select("manager")


def manager_typo_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of cleaned manager names within two edits, or with the same words reordered."""
    return near_duplicates(_manager_names(spark, root), "manager", max_distance=2)


def manager_name_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Clusters of probable spellings of one manager: components of the typo-candidate graph."""
    names = _manager_names(spark, root)
    edges = near_duplicates(names, "manager", max_distance=2).select(F.col("name_a").alias("a"),
                                                                     F.col("name_b").alias("b"))
    labels = connected_components(names.select(F.col("manager").alias("node")), edges)
    sizes = labels.groupBy("component").agg(_count().alias("cluster_size"))
    return labels.join(sizes, "component").select(F.col("node").alias("manager"), F.col("component").alias("cluster"),
                                                  "cluster_size")
