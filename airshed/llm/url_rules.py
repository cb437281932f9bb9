"""URL parsing and allow/block rule matching on hosts and paths, using only DataFrame functions."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    flatten,
    inline,
    length,
    lit,
    regexp_extract,
    size,
    split,
    struct,
    substring_index,
)

from airshed.llm.frames import ROW_COLUMN, pack_rows, unpack_rows
from airshed.llm.text import ascii_lower, null_to_empty
from airshed.operators.lookup import Lookup

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


def extract_host(url: str | Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``. Empty if there is none."""
    return ascii_lower(regexp_extract(null_to_empty(url), _HOST_AND_PATH, 1))


def extract_path(url: str | Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``. Empty if the URL has no ``://``."""
    return regexp_extract(null_to_empty(url), _HOST_AND_PATH, 2)


def build_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build the rules DataFrame for ``match_rules`` from a short list of (verdict, host, path) tuples."""
    entries = array(*(struct(*map(lit, rule)) for rule in rules))
    typed_entries = entries.cast(
        "array<struct<verdict: string, host: string, path: string>>"
    )
    return spark.range(1, numPartitions=1).select(inline(typed_entries))


def match_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the ``host`` and ``path`` of each page's ``url``, plus the best matching ``rule`` and its ``rule_verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict`` columns and can be an arbitrarily large blocklist. A rule matches
    URLs on its host or any subdomain whose path starts with the rule's path. Rules are named by host and path, such as
    ``example.org/es/``. The longest name takes precedence, and ties go to the block rule. Both rule columns are null
    when nothing matches, as for a null URL. Rules containing a null are ignored.

    Rules are looked up by host suffix once per distinct host, so lookup cost does not grow with a host's page count.
    """
    valid_rules = rules.dropna(subset=["host", "path", "verdict"]).withColumn(
        "suffix", ascii_lower(col("host"))
    )
    rule_name = concat("suffix", "path")
    entry = struct(
        length(rule_name).alias("length"), "verdict", rule_name.alias("name"), "path"
    )
    by_suffix = Lookup.of(
        valid_rules.groupBy("suffix").agg(collect_set(entry).alias("entries")),
        ["suffix"],
    )
    max_labels = (
        by_suffix.values.select(F.max(size(split("suffix", r"\.")))).first()[0] or 1
    )

    df = pack_rows(pages, host=extract_host("url"), path=extract_path("url"))
    suffixes = array(
        *(
            substring_index("host", ".", -n_labels)
            for n_labels in range(1, max_labels + 1)
        )
    )
    suffixes_df = (
        df.select("host")
        .distinct()
        .select("host", explode(array_distinct(suffixes)).alias("suffix"))
    )
    candidates = by_suffix.attach(suffixes_df, spread_by="host")
    by_host = Lookup.of(
        candidates.groupBy("host").agg(
            flatten(collect_list("entries")).alias("entries")
        ),
        ["host"],
    )

    best_rule = array_max(
        F.filter("entries", lambda rule: col("path").startswith(rule["path"]))
    )
    matched_df = by_host.attach(df, "left", spread_by=f"{ROW_COLUMN}.url").withColumn(
        "best", best_rule
    )
    return unpack_rows(
        matched_df,
        "host",
        "path",
        rule=col("best.name"),
        rule_verdict=col("best.verdict"),
    )
