"""Personal data and credentials in text: detection and redaction.

Four kinds have fixed patterns: e-mail addresses, IPv4 addresses, payment card
numbers and international phone numbers.  Credentials (keys, tokens,
passwords) have no such pattern, so three weak labelers vote on every
candidate: a pattern, a gazetteer of known key prefixes and the words before
it.  Expectation-maximisation over the counts of vote patterns estimates how
reliable each labeler is, and its posteriors train a logistic classifier that
decides which candidates are credentials.

Everything that touches text is a DataFrame expression.  The driver sees one
table of counts whose size is bounded by the number of feature combinations.

Defined results: a null text counts as empty; an empty table gives an empty
result; every row is handled on its own, so repeated rows and ids repeat in the
result; columns of the input other than the text never take part.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A run of digits or letters is entered at its start or where the last match
# ended, so a long run is read once and not again from each of its characters.
_OCTET = r"0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2}|)"
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9]){13,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
KINDS = (*PATTERNS, "secret")

# Candidates for credentials: an unbroken run of 16 characters or more with a digit in it.
_CANDIDATE = r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_][A-Za-z0-9_-]{15,}+"
# Shapes of issued keys: hexadecimal digests and upper-case access key ids.
_KEY_SHAPE = r"^(?:(?=[0-9]*[a-f])[0-9a-f]{16,}|[A-Z]{4}[A-Z0-9]{16})$"
# Prefixes that issuers of keys and tokens publish.
KEY_PREFIXES = ("AKIA", "ASIA", "AIza", "ghp_", "gho_", "github_pat_", "glpat", "hf_", "npm_", "sk_live_", "sk_test_", "xoxb", "xoxp")
# Words that name a credential when they stand just before it.
CREDENTIAL_WORDS = ("password", "passwd", "pwd", "token", "secret", "api_key", "apikey", "access_key", "auth", "bearer", "credential")
_NAMED = r"(?i)(?:" + "|".join(CREDENTIAL_WORDS) + r")[\w-]{0,10}\s{0,3}[=:]?\s{0,3}[\"']?$"
_OTHER_NAMED = r"[\w-]\s{0,3}[=:]\s{0,3}[\"']?$"
# How often the labelers (shape, prefix, context) are taken to vote for, not at all and
# against, first for what is no credential, then for credentials.  This is where
# estimation starts.  Issuers choose prefixes that nothing else begins with, so how
# rarely the prefix labeler errs is known and kept.
BELIEF = np.array([
    [[0.1, 0.3, 0.6], [0.001, 0.998, 0.001], [0.1, 0.3, 0.6]],
    [[0.6, 0.3, 0.1], [0.5, 0.499, 0.001], [0.6, 0.3, 0.1]],
])
PREFIX = 1
_FEATURES = ("shape", "prefix", "context", "length", "digits", "mixed")


def _found(text: Column, pattern: str) -> Column:
    """Matches of a pattern with their code-point offsets and the 32 characters before each."""
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    steps = F.zip_with(F.slice(gaps, F.lit(1), F.size(hits)), hits, lambda gap, hit: F.struct(F.length(gap).alias("gap"), F.right(gap, F.lit(32)).alias("before"), hit.alias("hit")))
    none = F.array().cast("array<struct<start:int,end:int,hit:string,before:string>>")

    def place(done: Column, step: Column) -> Column:
        start = done["at"] + step["gap"]
        end = start + F.length(step["hit"])
        span = F.struct(start.alias("start"), end.alias("end"), step["hit"].alias("hit"), step["before"].alias("before"))
        return F.struct(end.alias("at"), F.array_append(done["spans"], span).alias("spans"))

    placed = F.aggregate(steps, F.struct(F.lit(0).alias("at"), none.alias("spans")), place, lambda done: done["spans"])
    return F.when(text.rlike(pattern), placed).otherwise(none)


def _valid(kind: str, span: Column) -> Column:
    hit = span["hit"]
    digits = F.regexp_replace(hit, "[^0-9]", "")
    if kind == "ip":
        return hit.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$")
    if kind == "card":
        return F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def _candidates(text: Column) -> Column:
    """Spans that may be credentials.  A number without letters is one only where a word says so."""
    return F.filter(_found(text, _CANDIDATE), lambda span: span["hit"].rlike("[A-Za-z]") | span["before"].rlike(_NAMED))


def _features(span: Column) -> Column:
    """Votes of the three labelers (1 for, -1 against, 0 abstains) and coarse traits of a candidate."""
    hit, before = span["hit"], span["before"]
    digits = F.length(F.regexp_replace(hit, "[^0-9]", "")) / F.length(hit)
    prefixed = F.lit(False)
    for prefix in KEY_PREFIXES:
        prefixed = prefixed | hit.startswith(prefix)
    return F.struct(
        F.when(hit.rlike(_KEY_SHAPE), 1).otherwise(-1).alias("shape"),
        F.when(prefixed, 1).otherwise(0).alias("prefix"),
        F.when(before.rlike(_NAMED), 1).when(before.rlike(_OTHER_NAMED), -1).otherwise(0).alias("context"),
        F.least(F.floor(F.length(hit) / 8), F.lit(6)).cast("int").alias("length"),
        F.floor(digits * 4).cast("int").alias("digits"),
        F.when(hit.rlike("[a-z]") & hit.rlike("[A-Z]"), 1).otherwise(0).alias("mixed"),
    )


def vote_reliabilities(votes: np.ndarray, counts: np.ndarray, steps: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation over counted vote patterns.

    ``votes`` has a row for each pattern and a column for each labeler.
    Returns the posterior of each pattern and, for each labeler, the chance of
    a vote for (1), none (0) and against (-1) given either truth.
    """
    values = np.array([1, 0, -1])
    seen = votes[:, :, None] == values
    belief, rates = BELIEF, BELIEF.copy()
    share = 0.5
    for _ in range(steps):
        said = np.einsum("nlv,tlv->tnl", seen, np.log(rates)).sum(axis=2)
        odds = said[1] - said[0] + math.log(share / (1 - share))
        posterior = 1 / (1 + np.exp(-np.clip(odds, -50, 50)))
        share = float((counts @ posterior + 1) / (counts.sum() + 2))
        for truth, weight in ((0, 1 - posterior), (1, posterior)):
            total = np.einsum("n,nlv->lv", counts * weight, seen) + belief[truth]  # one count of the belief is kept
            rates[truth] = total / total.sum(axis=1, keepdims=True)
        rates[0, PREFIX] = belief[0, PREFIX]
    return posterior, rates


def _design(traits: np.ndarray) -> np.ndarray:
    """Classifier inputs: an intercept, each vote for and against, and the traits."""
    votes = traits[:, :3]
    return np.column_stack([np.ones(len(traits)), votes == 1, votes == -1, traits[:, 3:] / np.array([6.0, 4.0, 1.0])])


def train_span_classifier(documents: DataFrame, text: str = "text") -> list[float] | None:
    """Weights of the credential classifier, or None where there are no candidates.

    One pass counts the candidates of each feature combination (at most some
    1,300 of them); estimation and training work on these counts.
    """
    candidate = F.explode(_candidates(F.coalesce(F.col(text), F.lit(""))))
    counted = documents.select(candidate.alias("span")).select(_features(F.col("span")).alias("f")).groupBy("f").count().collect()
    if not counted:
        return None
    counted.sort(key=lambda row: tuple(row["f"]))
    traits = np.array([[row["f"][name] for name in _FEATURES] for row in counted], dtype=float)
    counts = np.array([row["count"] for row in counted], dtype=float)
    posterior, _ = vote_reliabilities(traits[:, :3], counts)
    inputs = _design(traits)
    weights = np.zeros(inputs.shape[1])
    for _ in range(50):
        fitted = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slope = inputs.T @ (counts * (posterior - fitted)) - weights
        bend = (inputs * (counts * fitted * (1 - fitted))[:, None]).T @ inputs + np.eye(len(weights))
        step = np.linalg.solve(bend, slope)
        weights += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return weights.tolist()


def _is_secret(span: Column, weights: list[float]) -> Column:
    votes = _features(span)
    inputs = [F.lit(1.0), *((votes[name] == 1).cast("double") for name in _FEATURES[:3]), *((votes[name] == -1).cast("double") for name in _FEATURES[:3]), votes["length"] / 6, votes["digits"] / 4, votes["mixed"].cast("double")]
    return sum((F.lit(w) * x for w, x in zip(weights, inputs, strict=True)), F.lit(0.0)) > 0


def _as_spans(found: Column, kind: str) -> Column:
    return F.transform(found, lambda s: F.struct(s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("place"), s["end"].alias("end"), F.lit(kind).alias("kind")))


def find_personal_data(documents: DataFrame, weights: list[float] | None, text: str = "text") -> DataFrame:
    """One row for each document: ``row`` (its columns) and ``spans``.

    ``spans`` is an array of (start, place, end, kind) ordered by start, then
    kind; offsets count code points from 0 and ends are exclusive.  Matches of
    one kind do not overlap; those of different kinds may.  Credentials that
    overlap a span of a fixed kind are left to that span.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    found = documents.select(F.struct("*").alias("row"), whole.alias("text"))
    fixed = [_as_spans(F.filter(_found(F.col("text"), PATTERNS[kind]), partial(_valid, kind)), kind) for kind in PATTERNS]
    secrets = F.filter(_candidates(F.col("text")), lambda s: _is_secret(s, weights)) if weights else F.array().cast("array<struct<start:int,end:int,hit:string,before:string>>")
    found = found.select("row", F.concat(*fixed).alias("fixed"), _as_spans(secrets, "secret").alias("more"))
    apart = F.filter("more", lambda s: ~F.exists("fixed", lambda f: (f["start"] < s["end"]) & (s["start"] < f["end"])))
    return found.select("row", F.array_sort(F.concat("fixed", apart)).alias("spans"))


def redact(documents: DataFrame, text: str = "text", length: str | None = "n_chars") -> DataFrame:
    """The documents with every span replaced by its kind in brackets, such as ``[EMAIL]``.

    Overlapping spans become one mark.  Columns keep their names and order;
    ``length``, if the table has it, counts the code points of the new text.
    A null text stays null.
    """
    found = find_personal_data(documents, train_span_classifier(documents, text), text)
    whole = F.col("row")[text]

    def cut(done: Column, span: Column) -> Column:
        gap = F.substring(whole, done["at"] + 1, span["start"] - done["at"])
        fresh = span["start"] >= done["at"]
        mark = F.concat(gap, F.lit("["), F.upper(span["kind"]), F.lit("]"))
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), F.when(fresh, F.array_append(done["parts"], mark)).otherwise(done["parts"]).alias("parts"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    clean = F.aggregate("spans", start, cut, lambda done: F.concat(F.array_join(done["parts"], ""), F.substring(whole, done["at"] + 1, F.length(whole))))
    found = found.select("row", F.when(F.size("spans") > 0, clean).otherwise(whole).alias("clean"))
    replaced = {text: F.col("clean")} | ({length: F.length("clean").cast(documents.schema[length].dataType)} if length in documents.columns else {})
    return found.select(*(replaced.get(name, F.col("row")[name]).alias(name) for name in documents.columns))
