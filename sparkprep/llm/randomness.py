"""Statistical randomness tests for tokens, implemented with built-in Spark expressions.

Each test gives a p-value under the null hypothesis that the token was drawn uniformly from its alphabet. Random keys
have uniformly distributed p-values, while names, paths and counters have very small ones.
"""

from __future__ import annotations

import math
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkprep.functions.columns import case_when

# Alphabets of common encodings, smallest first, with symbols ordered by value.
ENCODINGS = {
    "decimal": digits,
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "base32": ascii_uppercase + "234567",
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "base62": ascii_uppercase + ascii_lowercase + digits,
    "base64": ascii_uppercase + ascii_lowercase + digits + "+/",
    "base64url": ascii_uppercase + ascii_lowercase + digits + "-_",
}

_CHARACTER_CLASSES = ("A-Z", "a-z", "0-9+/_-")
# Number of p-value histogram bins per power of ten.
_BINS_PER_DECADE = 4
# Non-random tokens rarely reach a p-value of 0.1, and only one random key in 10,000 falls below 0.0001.
_SURE_DECADES, _HOPELESS_DECADES = 1, 4


def with_randomness_tests(tokens: DataFrame) -> DataFrame:
    """Add each `token`'s `encoding` (the smallest matching alphabet) and the combined `p_value` of all tests.

    The tests are chi-squared uniformity of symbols and of character classes, runs above and below the alphabet's
    midpoint, and serial correlation. Both columns are null if the token is null, is shorter than two symbols, or
    matches no alphabet.
    """
    token = F.col("token")
    n = F.length("token").cast("double")
    encoding_cases = [
        ((n > 1) & (F.ltrim(token, F.lit(alphabet)) == ""), name)
        for name, alphabet in ENCODINGS.items()
    ]
    alphabet = F.create_map(
        *(F.lit(text) for pair in ENCODINGS.items() for text in pair)
    )[F.col("encoding")]
    with_encoding = tokens.withColumn("encoding", case_when(encoding_cases)).withColumn(
        "_alphabet", alphabet
    )

    # Index into bytes for O(1) access; finding the i-th character of a string is O(i).
    positions = F.when(
        F.col("encoding").isNotNull(), F.sequence(F.lit(1), F.length(token))
    )
    values = F.transform(
        positions,
        lambda pos: F.instr("_alphabet", F.substring("_bytes", pos, 1).cast("string"))
        - 1,
    )
    decoded = with_encoding.withColumn(
        "_bytes", F.explode(F.array(token.cast("binary")))
    )
    decoded = decoded.withColumn("_values", F.explode(F.array(values)))

    values = F.col("_values")
    alphabet_size = F.length("_alphabet").cast("double")
    scores = {
        "_symbols": _symbol_uniformity(values, n, alphabet_size),
        "_kinds": _class_uniformity(token, F.col("_alphabet"), n, alphabet_size),
        "_runs": _runs(values, n, alphabet_size),
        "_serial": _serial_correlation(values, n, alphabet_size),
    }
    scored = decoded.select(
        "*",
        F.inline(
            F.array(F.struct(*(score.alias(name) for name, score in scores.items())))
        ),
    )
    two_sided_log_p = [
        _log_normal_tail(F.abs(name)) + math.log(2) for name in ("_runs", "_serial")
    ]
    log_p_values = [
        _log_normal_tail(F.col("_symbols")),
        -F.col("_kinds") / 2,
        *two_sided_log_p,
    ]
    scored = scored.withColumn("_surprise", -sum(log_p_values))
    combined = scored.withColumn(
        "p_value", _fisher_combined_p_value(F.col("_surprise"), len(log_p_values))
    )
    return combined.drop("_alphabet", "_bytes", "_values", "_surprise", *scores)


def filter_random_tokens(scored: DataFrame, false_discovery_rate: float) -> DataFrame:
    """Keep rows whose `p_value` meets the threshold for their `encoding` and `length`, using Storey's (2002) estimate.

    Tokens are grouped by encoding and half-octave length bucket, since short tokens pass the tests by chance far more
    often. A group's high p-values give an estimate of how many of its tokens are random, and thus how many of those
    exceed any threshold. The remaining tokens above it are false discoveries. Each group uses the lowest threshold
    that keeps their share within `false_discovery_rate`. Tokens are counted by distinct `digest`, so a frequently
    repeated token cannot dominate its group.
    """
    group_keys = ["encoding", "_length_class"]
    binned = scored.filter(F.col("p_value") >= 10.0**-_HOPELESS_DECADES).withColumns(
        {
            "_length_class": F.floor(2 * F.log2("length")),
            "_bin": F.ceil(-_BINS_PER_DECADE * F.log10("p_value")),
        }
    )
    histogram = binned.groupBy(*group_keys, "_bin").agg(
        F.count_distinct("digest").alias("tokens")
    )

    group_window = Window.partitionBy(*group_keys)
    high_p_count = F.sum(
        F.when(
            F.col("_bin") <= _SURE_DECADES * _BINS_PER_DECADE, F.col("tokens")
        ).otherwise(0)
    ).over(group_window)
    expected_random = (
        (high_p_count + 1)
        / (1 - 10.0**-_SURE_DECADES)
        * (1 - F.pow(10.0, -F.col("_bin") / _BINS_PER_DECADE))
    )
    estimated_fdr = 1 - expected_random / F.sum("tokens").over(
        group_window.orderBy("_bin")
    )
    max_passing_bin = F.max(
        F.when(F.col("false_share") <= false_discovery_rate, F.col("_bin"))
    )
    cutoff = F.greatest(max_passing_bin, F.lit(_SURE_DECADES * _BINS_PER_DECADE)).alias(
        "_cut"
    )
    # Safe to broadcast: at most 9 encodings x 62 length buckets.
    cutoffs = F.broadcast(
        histogram.withColumn("false_share", estimated_fdr)
        .groupBy(*group_keys)
        .agg(cutoff)
    )
    return (
        binned.join(cutoffs, group_keys).filter("_bin <= _cut").select(*scored.columns)
    )


def _symbol_uniformity(values: Column, n: Column, alphabet_size: Column) -> Column:
    """Return the chi-squared statistic over symbols as a z-score, using the Wilson-Hilferty (1931) transformation."""
    counts = F.transform(
        F.array_distinct(values),
        lambda symbol: n - F.size(F.array_remove(values, symbol)),
    )
    sum_of_squares = _array_sum(F.transform(counts, lambda count: count * count))
    statistic = sum_of_squares * alphabet_size / n - n
    variance = 2 / (9 * (alphabet_size - 1))
    return (F.cbrt(statistic / (alphabet_size - 1)) - 1 + variance) / F.sqrt(variance)


def _class_uniformity(
    token: Column, alphabet: Column, n: Column, alphabet_size: Column
) -> Column:
    """Return the chi-squared statistic over uppercase letters, lowercase letters and other symbols.

    These classes are broad enough for even short tokens to populate. The statistic is evaluated with two degrees of
    freedom, which is conservative for an alphabet that lacks one of the classes.
    """

    def chi_squared_term(char_class: str) -> Column:
        observed, class_size = (
            F.length(F.regexp_replace(text, f"[^{char_class}]", ""))
            for text in (token, alphabet)
        )
        expected = n * class_size / alphabet_size
        return F.when(
            class_size > 0, F.pow(observed - expected, 2) / expected
        ).otherwise(0.0)

    return sum(map(chi_squared_term, _CHARACTER_CLASSES))


def _runs(values: Column, n: Column, alphabet_size: Column) -> Column:
    """Return the z-score of the number of runs above and below the alphabet's midpoint."""
    transitions = _sum_adjacent_pairs(
        values,
        lambda x, y: ((x < alphabet_size / 2) != (y < alphabet_size / 2)).cast(
            "double"
        ),
    )
    return (transitions - (n - 1) / 2) / F.sqrt((n - 1) / 4)


def _serial_correlation(values: Column, n: Column, alphabet_size: Column) -> Column:
    """Return the z-score of the lag-1 autocorrelation of the symbol values."""
    mean = (alphabet_size - 1) / 2
    variance = (alphabet_size * alphabet_size - 1) / 12
    return (
        _sum_adjacent_pairs(values, lambda x, y: (x - mean) * (y - mean))
        / variance
        / F.sqrt(n - 1)
    )


def _sum_adjacent_pairs(values: Column, pair_fn) -> Column:
    num_pairs = F.array_size(values) - 1
    return _array_sum(
        F.zip_with(
            F.slice(values, 1, num_pairs), F.slice(values, 2, num_pairs), pair_fn
        )
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _log_normal_tail(z: Column) -> Column:
    """Approximate the log of the standard normal upper tail probability (Börjesson and Sundberg, 1979)."""
    divisor = math.sqrt(2 * math.pi) * (0.661 * F.abs(z) + 0.339 * F.sqrt(z * z + 5.54))
    log_tail = -z * z / 2 - F.log(divisor)
    return F.when(z >= 0, log_tail).otherwise(F.log1p(-F.exp(log_tail)))


def _fisher_combined_p_value(neg_log_p_sum: Column, num_tests: int) -> Column:
    """Combine independent tests with Fisher's method, given the sum of their negative log p-values."""
    return F.exp(-neg_log_p_sum) * sum(
        F.pow(neg_log_p_sum, k) / math.factorial(k) for k in range(num_tests)
    )
