"""URL-based page filtering.

Allowlist and blocklist rules take precedence. For all other URLs, FP-growth mines sets of URL tokens that predict the
label "block" (Liu et al., "Integrating Classification and Association Rule Mining", KDD 1998), and an inverted index
matches them. Each distinct URL is classified once, and every step is a DataFrame operation.
"""

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.llm.frames import join_results, text_or_empty
from farelake.operators.joins import broadcast_if_small
from farelake.workspace import materialize_to_parquet

LISTED_RULE_SCHEMA = "verdict string, host string, path string"
MINED_RULE_SCHEMA = "confidence double, support long, tokens array<string>"

# Hostname keywords that indicate gambling, adult, pill, advertising and link-farm sites.
UNWANTED_HOST_WORDS = (
    "casino",
    "poker",
    "bets",
    "betting",
    "adult",
    "porn",
    "xxx",
    "pills",
    "viagra",
    "ads",
    "spam",
)

_TOKENS_PER_RUN = 3
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def parse_urls(pages: DataFrame, url_column: str = "url") -> DataFrame:
    """Parse each distinct ``url`` into ``host``, ``path`` and ``tokens``. A null URL becomes an empty string.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#``, with ASCII letters lowercased. The path ends at ``?``
    or ``#``. Without ``://`` both are empty. Tokens are the prefixed words of host, path and query, e.g. ``path:news``.
    """
    urls = pages.select(text_or_empty(url_column).alias("url")).distinct()
    return urls.select("url", *_url_component_columns())


def _url_component_columns() -> list[Column]:
    host, path, query = (
        F.regexp_extract("url", "://([^/?#]*)([^?#]*)([^#]*)", group)
        for group in (1, 2, 3)
    )
    tokens = F.concat(
        _words(host, "host"), _words(path, "path"), _words(query, "query")
    )
    lower_host = F.translate(host, _CAPITALS, _CAPITALS.lower())
    return [
        lower_host.alias("host"),
        path.alias("path"),
        F.array_distinct(tokens).alias("tokens"),
    ]


def _words(component: Column, prefix: str) -> Column:
    return F.transform(
        F.regexp_extract_all(F.lower(component), F.lit(r"\p{L}+"), 0),
        lambda word: F.concat(F.lit(f"{prefix}:"), word),
    )


def apply_listed_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the longest matching ``rule`` (host plus path) and its ``verdict`` to the output of :func:`parse_urls`.

    Both are null if no rule matches. ``rules`` follows :data:`LISTED_RULE_SCHEMA`. A rule matches its host and all
    subdomains, by path prefix. Block rules win ties on length. Rules with a null field are ignored.
    """
    rules = rules.dropna(subset=["verdict", "host", "path"]).selectExpr(
        "host AS domain", "path AS prefix", "verdict"
    )
    max_labels = rules.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    domains = F.array_distinct(
        F.array(
            *(
                F.substring_index("host", ".", -num_labels)
                for num_labels in range(1, max_labels + 1)
            )
        )
    )
    url_domains = urls.select("url", "path", F.explode(domains).alias("domain"))
    candidates = url_domains.join(broadcast_if_small(rules), "domain")
    rule = F.concat("domain", "prefix").alias("rule")
    best_rule = F.max(
        F.struct(F.length(rule), F.col("verdict") == "block", rule, "verdict")
    ).alias("best")
    matches = (
        candidates.filter(F.startswith("path", "prefix")).groupBy("url").agg(best_rule)
    )
    return urls.join(matches.select("url", "best.rule", "best.verdict"), "url", "left")


def bootstrap_labels(
    url_verdicts: DataFrame, blocked_keywords: Sequence[str] = UNWANTED_HOST_WORDS
) -> DataFrame:
    """Derive weak labels (``url``, ``blocked``) for an unlabelled crawl from the output of :func:`apply_listed_rules`.

    A URL is labelled as blocked if a listed rule blocks it or one of its host tokens is in ``blocked_keywords``.
    """
    has_keyword = F.arrays_overlap(
        "tokens",
        F.lit([f"host:{word}" for word in blocked_keywords]).cast("array<string>"),
    )
    return url_verdicts.select(
        "url", (has_keyword | F.col("verdict").eqNullSafe("block")).alias("blocked")
    )


def mine_block_rules(
    labelled_urls: DataFrame,
    *,
    least_support: float = 0.001,
    min_count: int = 2,
    min_confidence: float = 0.95,
    max_rule_length: int = 3,
) -> DataFrame:
    """Mine rules of up to ``max_rule_length`` tokens that predict ``blocked`` from the distinct labelled URLs.

    The blocked URLs that a rule matches must number at least ``min_count`` and make up at least ``least_support`` of
    all labelled URLs. A rule is pruned if a proper subset of it is also a rule. Tokens that occur in exactly the same
    URLs would yield redundant itemsets, so only the alphabetically first is used in multi-token rules. Null labels are
    ignored.
    """
    examples = (
        labelled_urls.filter("blocked IS NOT NULL")
        .select(text_or_empty("url").alias("url"), "blocked")
        .distinct()
    )
    examples = materialize_to_parquet(
        examples.select(
            F.monotonically_increasing_id().alias("example"),
            "blocked",
            _url_component_columns()[-1],
        )
    )
    min_support_count = max(min_count, least_support * examples.count())
    metrics = [
        F.expr("avg(int(blocked)) AS confidence"),
        F.count_if("blocked").alias("support"),
    ]
    meets_thresholds = (F.col("support") >= min_support_count) & (
        F.col("confidence") >= min_confidence
    )

    occurrences = examples.select(
        "example", "blocked", F.explode("tokens").alias("token")
    )
    url_set_hash = F.bit_xor(F.xxhash64("example")).alias("holders")
    token_stats = occurrences.groupBy("token").agg(
        *metrics, F.count("*").alias("urls"), url_set_hash
    )
    # A token that is a rule by itself goes into singleton baskets, as any longer rule containing it would be pruned.
    token_stats = token_stats.filter(F.col("support") >= min_support_count).withColumn(
        "alone", F.when(meets_thresholds, F.col("token"))
    )
    items = broadcast_if_small(
        materialize_to_parquet(
            token_stats.groupBy("urls", "holders", "alone").agg(
                F.min("token").alias("token")
            )
        )
    )
    baskets = (
        occurrences.filter("blocked").join(items, "token").groupBy("example", "alone")
    )
    baskets = baskets.agg(F.sort_array(F.collect_list("token")).alias("tokens"))
    candidates = materialize_to_parquet(
        _sort_tokens_by_frequency(
            _mine_frequent_itemsets(baskets, min_support_count, max_rule_length), items
        )
    )

    rules = _match_rules(examples, candidates).groupBy("matched.tokens").agg(*metrics)
    rules = materialize_to_parquet(
        rules.filter(meets_thresholds).select("confidence", "support", "tokens")
    )
    redundant = (
        _match_rules(rules.select("tokens"), rules)
        .filter("size(matched.tokens) < size(tokens)")
        .select("tokens")
    )
    return materialize_to_parquet(
        rules.join(redundant, "tokens", "left_anti").select(*rules.columns)
    )


def _mine_frequent_itemsets(
    baskets: DataFrame, min_support_count: float, max_length: int
) -> DataFrame:
    """Return all itemsets of up to ``max_length`` tokens that meet ``min_support_count``. May include rarer ones."""
    sub_baskets = materialize_to_parquet(_split_baskets(baskets, max_length))
    if (count := sub_baskets.count()) < min_support_count:
        return baskets.sparkSession.createDataFrame([], "tokens array<string>")
    itemsets = (
        FPGrowth(minSupport=(min_support_count - 1e-6) / count)
        .fit(sub_baskets)
        .freqItemsets
    )
    return itemsets.filter(F.size("items") <= max_length).select(
        F.col("items").alias("tokens")
    )


def _split_baskets(baskets: DataFrame, max_length: int) -> DataFrame:
    """Split each basket into small chunks, and emit every combination of ``max_length`` chunks as ``items``.

    FP-growth enumerates all frequent subsets, which is exponential in basket size. Splitting bounds that size, while
    any ``max_length`` tokens still co-occur in at least one sub-basket. Small enough baskets pass through unchanged.
    """
    num_chunks = F.greatest(
        F.ceil(F.size("tokens") / _TOKENS_PER_RUN), F.lit(max_length)
    ).cast("int")
    chunk_tokens = F.slice(
        "tokens", F.col("run") * _TOKENS_PER_RUN + 1, _TOKENS_PER_RUN
    )
    sub_baskets = baskets.select(
        "tokens", F.array().cast("array<string>").alias("items"), F.lit(-1).alias("run")
    )
    for remaining in range(max_length, 0, -1):
        sub_baskets = sub_baskets.withColumn(
            "run", F.explode(F.sequence(F.col("run") + 1, num_chunks - remaining))
        )
        sub_baskets = sub_baskets.withColumn("items", F.concat("items", chunk_tokens))
    return sub_baskets.select("items")


def _sort_tokens_by_frequency(rules: DataFrame, token_stats: DataFrame) -> DataFrame:
    rule_tokens = rules.select(
        F.col("tokens").alias("rule"), F.explode("tokens").alias("token")
    ).join(token_stats, "token")
    sorted_tokens = F.sort_array(F.collect_list(F.struct("urls", "token")))["token"]
    return rule_tokens.groupBy("rule").agg(sorted_tokens.alias("tokens")).drop("rule")


def _match_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to every rule (as ``matched``) whose tokens are a subset of the row's ``tokens``.

    The inverted index keys each rule by its first token only, which is its rarest, to limit false candidates.
    """
    index = rules.select(
        F.col("tokens")[0].alias("token"), F.struct("*").alias("matched")
    )
    candidates = df.select("*", F.explode("tokens").alias("token")).join(
        broadcast_if_small(index), "token"
    )
    return candidates.filter(
        "forall(matched.tokens, needed -> array_contains(tokens, needed))"
    )


def classify_urls(
    pages: DataFrame,
    url_verdicts: DataFrame,
    mined_rules: DataFrame,
    url_column: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``mined_rule`` to the pages.

    ``url_verdicts`` is the output of :func:`apply_listed_rules` for their URLs. If no listed rule matches, the verdict
    is ``block`` when a mined rule matches and otherwise ``allow``, as for null and malformed URLs. ``mined_rule`` holds
    the tokens of the highest-confidence match.
    """
    unmatched_urls = url_verdicts.filter("rule IS NULL").select("url", "tokens")
    mined_matches = (
        _match_rules(unmatched_urls, mined_rules)
        .groupBy("url")
        .agg(F.max("matched")["tokens"].alias("mined_rule"))
    )
    verdict = F.expr(
        "coalesce(verdict, if(mined_rule IS NULL, 'allow', 'block')) AS verdict"
    )
    classified_urls = url_verdicts.join(mined_matches, "url", "left").select(
        "url", "host", "path", "rule", verdict, "mined_rule"
    )
    return join_results(
        pages, text_or_empty(url_column), materialize_to_parquet(classified_urls)
    )
