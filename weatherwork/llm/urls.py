"""URL filtering by explicit rules, falling back to host reputation when no rule matches.

Reputation uses a hierarchical beta-binomial model: a host's bad-page rate is shrunk toward
its registered domain's, the domain's toward its public suffix's, and the suffix's toward the
whole crawl's. The prior strength at each level is estimated from the data. The prior dominates
for hosts with few labelled pages, and the observed rate dominates for hosts with many. The
implementation uses only built-in DataFrame functions.
"""

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weatherwork.llm.frames import shuffle_join_lookup
from weatherwork.operators.joins import Lookup, lookup_join
from weatherwork.workspace import checkpoint, checkpoint_with_metrics

ALLOW, BLOCK = "allow", "block"
LEVELS = ("crawl", "suffix", "domain", "site")
# Prior strength as a page pseudo-count: minimum, maximum, and fallback if it can't be estimated.
MIN_STRENGTH = 1.0
MAX_STRENGTH = 1_000.0
UNIFORM_STRENGTH = 2.0

# Common multi-label public suffixes. Pass the full Public Suffix List for a production crawl.
COMPOUND_SUFFIXES = (
    "ac.jp ac.uk blogspot.com co.id co.il co.in co.jp co.kr co.nz co.uk co.za com.ar com.au "
    "com.br com.cn com.hk com.mx com.sg com.tr com.tw edu.au github.io gov.au gov.uk ne.jp "
    "net.au or.jp org.au org.uk"
).split()
# Keywords that flag a URL as advertising, gambling or adult content.
BLOCKED_WORDS = (
    "ads adult betting casino escort payday pills porn spam viagra xxx".split()
)


class Rule(NamedTuple):
    """An allow or block rule matching the prefix `path` on `host` and all its subdomains."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        """The host and path as one string."""
        return self.host + self.path


def url_host(url: Column) -> Column:
    """Extract the host, from the first `://` up to `/`, `?` or `#`, and lowercase A-Z.

    Returns an empty string if the URL is null or has no `://`.
    """
    host = F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1)
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path up to `?` or `#`, or an empty string if the URL is null or has no `://`."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def weak_spam_label(
    url: Column, html: Column, max_symbol_ratio: float = 0.08
) -> Column:
    """Flag pages with a blocked keyword in the URL or a high symbol ratio in the visible text.

    Intended as a weak label for crawls without reviewed pages. Returns null (unlabelled) if the
    URL has no blocked keyword and the page has no visible text.
    """
    markup_pattern = r"(?is)<(script|style)\b.*?(?:</\1>|\z)|<[^<>]*+>|&#?\w{1,8};"
    visible_text = F.regexp_replace(html, markup_pattern, "")
    symbols = F.regexp_replace(visible_text, r"[\p{L}\p{M}\p{N}\s]++", "")
    is_symbol_heavy = (
        F.try_divide(F.length(symbols), F.length(visible_text)) > max_symbol_ratio
    )
    has_blocked_word = F.coalesce(url, F.lit("")).rlike(
        rf"(?i)\b(?:{'|'.join(BLOCKED_WORDS)})\b"
    )
    return has_blocked_word | is_symbol_heavy


def classify_urls(
    pages: DataFrame,
    is_bad: Column,
    rules: Iterable[Rule] = (),
    max_bad_rate: float = 0.5,
    z: float = 1.645,
    suffixes: Iterable[str] = COMPOUND_SUFFIXES,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Return each row's id, `host`, `path`, `rule`, `verdict`, `bad_rate` and `bad_rate_low`.

    `is_bad` is the page label, or null if unlabelled. The longest matching rule applies, with
    block rules taking precedence on ties. If no rule matches, a page is blocked when its host's
    `bad_rate_low` (`z` standard deviations below the posterior mean) exceeds `max_bad_rate`.
    A URL without a host has no reputation and is allowed. Duplicate rows are counted
    separately, and other columns are ignored.
    """
    url = F.col(url_col)
    parsed_df = pages.select(
        F.col(id_col).alias("id"),
        url_host(url).alias("host"),
        url_path(url).alias("path"),
        is_bad.alias("is_bad"),
    )
    # Normalize the host by stripping credentials, the port and any trailing dot.
    site = F.regexp_replace("host", r"(?s)^.*@|\.?(?::\d*)?\z", "")
    parsed_df = checkpoint(parsed_df.withColumn("site", site))
    reputations = compute_site_reputations(
        parsed_df.where(F.col("site") != ""), z, suffixes
    )
    rate_lookup = Lookup.measure(reputations.select("site", "bad_rate", "bad_rate_low"))
    if rate_lookup.fits_broadcast:
        scored_df = parsed_df.join(rate_lookup.hinted, "site", "left")
    else:
        scored_df = shuffle_join_lookup(parsed_df, rate_lookup.rows, "site")
    reputation_verdict = F.when(F.col("bad_rate_low") > max_bad_rate, BLOCK).otherwise(
        ALLOW
    )
    return scored_df.withColumn("fit", _longest_matching_rule(rules)).select(
        F.col("id").alias(id_col),
        "host",
        "path",
        F.col("fit.name").alias("rule"),
        F.coalesce("fit.verdict", reputation_verdict).alias("verdict"),
        "bad_rate",
        "bad_rate_low",
    )


def compute_site_reputations(
    outcomes: DataFrame, z: float = 1.645, suffixes: Iterable[str] = COMPOUND_SUFFIXES
) -> DataFrame:
    """Aggregate `is_bad` by `site` into counts, a posterior `bad_rate` and its lower bound."""
    counts = outcomes.groupBy("site").agg(
        F.count("is_bad").alias("n"), F.count_if("is_bad").alias("bad")
    )
    tables = {
        "site": checkpoint(
            counts.withColumns(_ancestors(F.col("site"), list(suffixes)))
        )
    }
    strengths = {"crawl": UNIFORM_STRENGTH}
    for depth in range(len(LEVELS) - 1, 0, -1):
        child, parent = LEVELS[depth], LEVELS[depth - 1]
        tables[parent], strengths[child] = _estimate_parent_prior(
            tables[child], LEVELS[:depth]
        )

    scored_df = tables["crawl"].withColumn("prior", F.lit(0.5))
    for parent, child in zip(LEVELS, LEVELS[1:]):
        parent_counts = scored_df.select(
            parent,
            (F.col("bad") + strengths[parent] * F.col("prior")).alias("parent_bad"),
            (F.col("n") + strengths[parent]).alias("parent_n"),
        )
        # Leave-one-out prior: the parent's posterior, excluding the child's own pages.
        prior = (F.col("parent_bad") - F.col("bad")) / (F.col("parent_n") - F.col("n"))
        scored_df = lookup_join(tables[child], parent_counts, [parent]).withColumn(
            "prior", prior
        )

    effective_n = F.col("n") + strengths["site"]
    posterior_mean = (F.col("bad") + strengths["site"] * F.col("prior")) / effective_n
    scored_df = scored_df.withColumn("bad_rate", posterior_mean)
    lower_bound = _wilson_lower_bound(F.col("bad_rate"), effective_n + 1, z)
    scored_df = scored_df.withColumn("bad_rate_low", lower_bound)
    return scored_df.select(
        "site", "domain", "suffix", "n", "bad", "bad_rate", "bad_rate_low"
    )


def _ancestors(site: Column, suffixes: list[str]) -> dict[str, Column]:
    """Return the `domain`, `suffix` and `crawl` grouping keys for a site.

    An IP address is its own domain, and all IP addresses share the empty suffix.
    """
    n_suffix_labels = F.lit(1)
    for n_labels in sorted({suffix.count(".") + 1 for suffix in suffixes}):
        is_public_suffix = F.substring_index(site, ".", -n_labels).isin(suffixes)
        n_suffix_labels = F.when(is_public_suffix, n_labels).otherwise(n_suffix_labels)

    def get_last_labels(n_labels: Column) -> Column:
        return F.call_function("substring_index", site, F.lit("."), -n_labels)

    is_ip_address = site.rlike(r"^(?:[\d.]+|\[.*\])$")
    return {
        "domain": F.when(is_ip_address, site).otherwise(
            get_last_labels(n_suffix_labels + 1)
        ),
        "suffix": F.when(is_ip_address, "").otherwise(get_last_labels(n_suffix_labels)),
        "crawl": F.lit(0),
    }


def _estimate_parent_prior(
    children: DataFrame, keys: tuple[str, ...]
) -> tuple[DataFrame, float]:
    """Aggregate counts by parent and estimate the prior strength for the child level.

    Uses the method of moments: Pearson's chi-squared statistic across siblings exceeds its
    degrees of freedom in proportion to 1 / (strength + 1).
    """
    n = F.col("n").cast("double")
    bad = F.col("bad").cast("double")
    parents = children.groupBy(*keys).agg(
        F.sum("n").alias("n"),
        F.sum("bad").alias("bad"),
        (F.count_if(n > 0) - 1).alias("freedom"),
        F.sum(n * n).alias("squared_n"),
        F.sum(F.try_divide(bad * bad, n)).alias("squared_bad"),
    )
    has_both_labels = (bad > 0) & (bad < n)
    chi_squared = (F.col("squared_bad") - bad * bad / n) / (bad / n * (1 - bad / n))
    parents, metrics = checkpoint_with_metrics(
        parents,
        excess=F.sum(F.when(has_both_labels, chi_squared - F.col("freedom"))),
        scale=F.sum(
            F.when(has_both_labels, n - F.col("squared_n") / n - F.col("freedom"))
        ),
    )
    if not metrics["scale"] or metrics["scale"] < 1:
        return parents, UNIFORM_STRENGTH
    strength = (
        metrics["scale"] / metrics["excess"] - 1
        if metrics["excess"] > 0
        else MAX_STRENGTH
    )
    return parents, min(max(strength, MIN_STRENGTH), MAX_STRENGTH)


def _wilson_lower_bound(mean: Column, n: Column, z: float) -> Column:
    """Approximate a beta distribution's lower quantile in closed form, with skew near 0 and 1."""
    margin = z * F.sqrt(mean * (1 - mean) / n + z * z / (4 * n * n))
    return F.greatest((mean + z * z / (2 * n) - margin) / (1 + z * z / n), F.lit(0.0))


def _longest_matching_rule(rules: Iterable[Rule]) -> Column:
    """Return the `name` and `verdict` of the longest rule matching `host` and `path`, or null."""
    host, matches = F.col("host"), []
    for rule in sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK)
    ):
        host_matches = (host == rule.host) | host.endswith(f".{rule.host}")
        result = F.struct(
            F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
        )
        matches.append(
            F.when(host_matches & F.col("path").startswith(rule.path), result)
        )
    return F.coalesce(*matches, F.lit(None).cast("struct<name string, verdict string>"))
