"""Detect and redact credentials using only built-in Spark functions.

High-recall regexes find candidates, and a random forest filters out false positives: digests, identifiers,
placeholders and long words. All processing is row-local, so there is no shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.llm.forest import Forest, fit_forest

REPLACEMENT = "[SECRET]"
CONTEXT_CHARACTERS = 40

# Context keywords and path fragments that make a candidate more or less likely to be a secret.
SECRET_WORDS = "auth|bearer|credential|key|passphrase|passwd|password|pwd|secret|token"
BENIGN_WORDS = "build|checksum|commit|digest|etag|hash|id|integrity|md5|revision|sha1|sha256|uuid|version"
EXAMPLE_WORDS = "dummy|example|fake|placeholder|sample"
SENSITIVE_PATHS = "[.]env|config|credential|deploy|secret|settings"
BENIGN_PATHS = "[.]lock|[.]sum|changelog|docs?/|example|fixture|readme|test"

# Match a PEM private key of any length through its END line or, if truncated, through its last base64 line.
_PEM_SEPARATOR = r"(?:\s|\\[rn])++"
_COMPLETE_PEM_BODY = r"(?:[^-]++|-(?!----))*+-----END [A-Z ]{1,40}-----"
_TRUNCATED_PEM_BODY = rf"(?:{_PEM_SEPARATOR}[\w-]++: [^\r\n\\]{{0,128}}+)*+(?:{_PEM_SEPARATOR}[A-Za-z0-9+/=]{{16,}}+)++"

_QUOTED_VALUE = r"""[^\s"']{6,}+(?=["'])"""
_BARE_VALUE = r"""(?![/=:])[^\s"',;&]{5,}[^\s"',;&.)]"""

# Patterns for candidate secrets. Each matches only the value, with no unbounded lookbehind or backtracking.
CANDIDATE_PATTERNS = (
    rf"-----BEGIN [A-Z ]{{0,20}}PRIVATE KEY[A-Z ]{{0,10}}-----(?:{_COMPLETE_PEM_BODY}|{_TRUNCATED_PEM_BODY})",
    r"(?<![_-])eyJ[\w-]{8,}+\.[\w-]{8,}+\.[\w-]++",  # A JSON Web Token (JWT).
    rf"""(?<=[=:]\s?["']){_QUOTED_VALUE}""",
    r"""(?<=:)[^\s"':/@]{6,}+(?=@\w)""",  # The password in a URL.
    rf"(?<=[=:]\s?){_BARE_VALUE}",
    r"(?<![_+/-])(?=[\w+/-]{20})(?=.[a-z_+/-]*+[A-Z\d])[\w+/-]++(?:={1,2}+(?![^\s\"',;.]))?",  # A long mixed token.
)
_WORD_START = "(?<![A-Za-z0-9])"
_UNSPACED_PATTERN = "|".join(CANDIDATE_PATTERNS)

# Any amount of whitespace may separate a value from its "=", ":" or secret keyword. Lookbehind must be bounded, so
# these patterns also consume the leading whitespace and quote. Unless a word is explicitly assigned to a secret
# keyword, they defer to the patterns above when those match inside it, such as the password in a URL.
_VALUE_PREFIX = r"""^\s*+["']?"""
_VALUE = f"""(?:["']{_QUOTED_VALUE}|{_BARE_VALUE})"""
_AFTER_SECRET_WORD = "|".join(rf"(?<={word}\s)" for word in SECRET_WORDS.split("|"))
SPACED_PATTERNS = (
    rf"""(?=\h)(?<=(?i:{SECRET_WORDS})["']?\h?[=:]\h)\h++(?!["']?-----BEGIN ){_VALUE}""",
    rf"(?i:(?<=[=:]\s)|{_AFTER_SECRET_WORD})\s*+(?!\S*?{_WORD_START}(?:{_UNSPACED_PATTERN})){_VALUE}",
)
CANDIDATE_REGEX = f"{_WORD_START}(?:{_UNSPACED_PATTERN}|{'|'.join(SPACED_PATTERNS)})"

# Credential prefixes used by well-known issuers.
ISSUER_PREFIXES = {
    "private_key": "-----BEGIN ",
    "web_token": "eyJ",
    "aws_key": "(AKIA|ASIA)[A-Z0-9]{16}$",
    "github_token": "gh[pousr]_|github_pat_",
    "gitlab_token": "glpat-",
    "google_key": "AIza",
    "slack_token": "xox[abprs]-",
    "api_key": "[sr]k_live_|sk-",
}

# Words commonly found in identifiers and placeholders.
COMMON_WORDS = """
    access account admin api application auth base bearer buffer build cache change class client code config connect
    content context control create data default define delete document dummy element enter environ error event example
    factory false field file find format function get handle header here http index input insert instance interface item
    key length list load local manage message method model name none null number object option param pass path
    placeholder please private process property provide public read redacted replace request require resource response
    result sample secret server service session set source state store stream string system test text thing this time
    token true type update user valid value variable view word write your
""".split()


def fit_secret_forest(
    findings: DataFrame, num_trees: int = 24, max_depth: int = 9
) -> Forest:
    """Fit a random forest on labelled findings: rows from ``find_candidates`` with a boolean ``is_secret``.

    Unlabelled findings are ignored, and null strings are treated as empty. With no labelled findings, the model
    classifies every candidate as a secret.
    """
    text_cols = (
        F.coalesce(name, F.lit("")).alias(name)
        for name in ("value", "before", "after", "path")
    )
    labelled = findings.filter("is_secret IS NOT NULL").select(
        F.struct(*text_cols).alias("c"), "is_secret"
    )
    examples = labelled.selectExpr(
        f"inline(array({_features_sql('c')}))", "int(is_secret) AS label"
    )
    return (
        Forest(("1D",))
        if examples.isEmpty()
        else fit_forest(examples, "label", num_trees, max_depth)
    )


def find_candidates(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Return one row per candidate for review: ``doc_id``, ``value``, ``before``/``after`` context, and ``path``."""
    return _with_candidates(docs, path).select("row.doc_id", F.inline("candidates"))


def scan_secrets(
    docs: DataFrame, forest: Forest, path: str | None = None, min_score: float = 0.5
) -> DataFrame:
    """Redact the secrets in each row's ``text`` and add a ``findings`` column listing all its candidates.

    A finding has a ``kind``, a zero-based ``start`` and a ``length`` in characters of the original text, a ``score``
    and an ``is_secret`` flag. It never includes the value. ``path`` names the column holding each text's source path.

    A null text stays null and has no findings. Rows are scanned independently of their ids, so duplicates are
    preserved. Other columns are passed through, except that an existing ``findings`` column is replaced.
    """
    row = (
        F.col("row")
        .withField("text", F.col("redacted"))
        .withField("findings", F.col("findings"))
    )
    return (
        _score_and_redact(docs, forest, path, min_score)
        .select(row.alias("row"))
        .select("row.*")
    )


def redact_secrets(
    docs: DataFrame, forest: Forest, path: str | None = None, min_score: float = 0.5
) -> DataFrame:
    """Redact secrets like ``scan_secrets``, without adding the ``findings`` column."""
    row = F.col("row").withField("text", F.col("redacted"))
    return (
        _score_and_redact(docs, forest, path, min_score)
        .select(row.alias("row"))
        .select("row.*")
    )


def _with_candidates(docs: DataFrame, path: str | None) -> DataFrame:
    """Return each ``row`` with its ``candidates`` and the ``gaps`` of text before, between and after them."""
    text, source_path = (
        F.coalesce(column.cast("string"), F.lit(""))
        for column in (F.col("text"), _column_or_null(path))
    )
    # Splitting evaluates the regex a second time, so skip it in the common case of no matches.
    segments = F.when(
        F.size("matches") > 0, F.split("text", CANDIDATE_REGEX)
    ).otherwise(F.array("text"))
    prefixes = F.transform(
        "matches", lambda match: F.regexp_extract(match, _VALUE_PREFIX, 0)
    )
    # Collapse whitespace and include the previous candidate: a value's key may be padded beyond the context window, or
    # be a candidate itself.
    before = r"regexp_replace(concat_ws('', get(gaps, i - 1), get(values, i - 1), gaps[i]), '\\s{2,}', ' ')"
    candidates = f"""transform(values, (value, i) -> struct(value,
        right({before}, {CONTEXT_CHARACTERS}) AS before, left(gaps[i + 1], {CONTEXT_CHARACTERS}) AS after, path))"""
    return (
        docs.select(
            F.struct("*").alias("row"), text.alias("text"), source_path.alias("path")
        )
        .withColumn("matches", F.regexp_extract_all("text", F.lit(CANDIDATE_REGEX), 0))
        .withColumn(
            "values",
            F.transform(
                "matches", lambda match: F.regexp_replace(match, _VALUE_PREFIX, "")
            ),
        )
        .withColumn(
            "gaps",
            F.zip_with(
                segments, prefixes, lambda gap, prefix: F.concat_ws("", gap, prefix)
            ),
        )
        .withColumn("candidates", F.expr(candidates))
    )


def _score_and_redact(
    docs: DataFrame, forest: Forest, path: str | None, min_score: float
) -> DataFrame:
    scores = f"transform(transform(candidates, c -> {_features_sql('c')}), f -> {forest.probability('f')})"
    classified = f"zip_with(values, {scores}, (value, score) -> struct(value, score, score >= {min_score} AS is_secret))"
    parts = f"zip_with(gaps, judged, (gap, j) -> gap || if(j.is_secret, '{REPLACEMENT}', coalesce(j.value, '')))"
    kind_cases = " ".join(
        f"WHEN j.value RLIKE '^({prefix})' THEN '{kind}'"
        for kind, prefix in ISSUER_PREFIXES.items()
    )
    end_offsets = _running_sums_sql(
        "transform(values, (value, i) -> length(gaps[i]) + length(value))"
    )
    findings = f"""zip_with(judged, {end_offsets}, (j, stop) -> struct(
        CASE {kind_cases} ELSE 'generic' END AS kind, stop - length(j.value) AS start, length(j.value) AS length,
        j.score, j.is_secret))"""
    redacted = f"if(size(judged) > 0, array_join({parts}, ''), row.text)"
    scored = _with_candidates(docs, path).withColumn("judged", F.expr(classified))
    return scored.selectExpr(
        "row", f"{redacted} AS redacted", f"{findings} AS findings"
    )


def _features_sql(candidate: str) -> str:
    """Build a SQL expression for a struct of the candidate's numeric features."""
    value, before, after, path = (
        f"{candidate}.{name}" for name in ("value", "before", "after", "path")
    )
    length = f"greatest(length({value}), 1)"

    def match_ratio(pattern: str) -> str:
        return f"1 - length(regexp_replace({value}, '{pattern}', '')) / {length}"

    def has_match(text: str, pattern: str) -> str:
        return f"int({text} RLIKE '{pattern}')"

    features = {
        "length": length,
        "class_transitions": f"regexp_count({value}, '[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+') / {length}",
        "syllable_transitions": f"regexp_count({value}, '(?i)[b-df-hj-np-tv-z][aeiou]') / {length}",
        "variety": f"size(array_distinct(split({value}, ''))) / least({length}, 16)",
        "digits": match_ratio("[0-9]"),
        "capitals": match_ratio("[A-Z]"),
        "symbols": match_ratio("[^a-zA-Z0-9]"),
        "brackets": has_match(value, "[<{(]|^[$%]|]"),
        "dictionary_coverage": match_ratio(
            f"(?i){'|'.join(sorted(COMMON_WORDS, key=len, reverse=True))}"
        ),
        "known_issuer": has_match(value, f"^({'|'.join(ISSUER_PREFIXES.values())})"),
        "private_path": has_match(path, f"(?i){SENSITIVE_PATHS}"),
        "harmless_path": has_match(path, f"(?i){BENIGN_PATHS}"),
        "in_url": f"{has_match(before, '://[^/ ]*:$')} * {has_match(after, '^@')}",
        "after_secret_word": has_match(
            before, f"(?i)({SECRET_WORDS})( is)?[^a-z0-9]*$"
        ),
        "after_harmless_word": has_match(before, f"(?i)({BENIGN_WORDS})[^a-z0-9]*$"),
        "near_secret_word": has_match(f"{before} || {after}", f"(?i){SECRET_WORDS}"),
        "near_example_word": has_match(f"{before} || {after}", f"(?i){EXAMPLE_WORDS}"),
    }
    return f"struct({', '.join(f'double({expression}) AS {name}' for name, expression in features.items())})"


def _running_sums_sql(array_expr: str, block_size: int = 256) -> str:
    """Build a SQL expression for an array's running sums, computed in blocks to scale to texts with many candidates.

    ``transform`` over a one-element array acts as a let binding, so the value is evaluated once rather than per use.
    """

    def sum_sql(values: str) -> str:
        return f"aggregate({values}, 0, (so_far, n) -> so_far + n)"

    block_sums = f"transform(sequence(0, int(size(ns) / {block_size})), b -> {sum_sql(f'slice(ns, b * {block_size} + 1, {block_size})')})"
    prior_blocks = f"slice(blocks, 1, int(k / {block_size}))"
    block_prefix = f"slice(ns, k - k % {block_size} + 1, k % {block_size} + 1)"
    running_sums = f"transform(ns, (unused, k) -> {sum_sql(prior_blocks)} + {sum_sql(block_prefix)})"
    return f"transform(array({array_expr}), ns -> transform(array({block_sums}), blocks -> {running_sums})[0])[0]"


def _column_or_null(name: str | None) -> Column:
    return F.col(name) if name else F.lit(None)
