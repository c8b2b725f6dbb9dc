"""Column expressions over response and context text.

All of them are built from Spark's own string and array functions, so they run in
the JVM next to the scan; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.config import CERTAINTY_PHRASES, TOKEN_STRIP_CHARS

# White space as Python's str.split() sees it: tab to carriage return, the
# information separators, space, next line and every Unicode separator (which
# includes the no-break space).
WHITESPACE_CLASS = r"[\t-\r\x1c-\x20\x85\p{Z}]"

# Letters, digits and underscore of any script: what may not touch a whole word.
WORD_CHAR_CLASS = r"[\p{L}\p{N}_]"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def response_length(text: str | Column) -> Column:
    """Length in Unicode code points; null stays null."""
    return F.length(_col(text))


def token_set(text: str | Column, min_length: int = 3, strip_chars: str = TOKEN_STRIP_CHARS) -> Column:
    """Distinct normalised words of a text, as an array; null for a null text.

    Split on white space, keep pieces longer than ``min_length`` characters (tested
    before stripping), strip ``strip_chars`` from both ends, lowercase, deduplicate.
    """
    pieces = F.split(_col(text), WHITESPACE_CLASS + "+")
    kept = F.filter(pieces, lambda p: F.length(p) > F.lit(min_length))
    normalised = F.transform(kept, lambda p: F.lower(F.btrim(p, F.lit(strip_chars))))
    return F.array_distinct(normalised)


def certainty_pattern(phrases: tuple[str, ...] = CERTAINTY_PHRASES) -> str:
    """Case-insensitive whole-word pattern for any of ``phrases``."""
    alternatives = "|".join(_regex_escape(p) for p in phrases)
    return rf"(?iu)(^|[^\p{{L}}\p{{N}}_])({alternatives})($|[^\p{{L}}\p{{N}}_])"


def _regex_escape(text: str) -> str:
    return "".join("\\" + ch if not (ch.isalnum() or ch == " ") else ch for ch in text)


def overconfidence_flag(text: str | Column, phrases: tuple[str, ...] = CERTAINTY_PHRASES) -> Column:
    """1 when the text uses a certainty phrase as a whole word, else 0 (null text gives 0)."""
    hit = _col(text).rlike(certainty_pattern(phrases))
    return F.when(hit, F.lit(1)).otherwise(F.lit(0)).cast("int")


def grounding_counts(response_tokens: Column, context_tokens: Column) -> tuple[Column, Column]:
    """(response token count, shared token count); both null when either side is null."""
    both = response_tokens.isNotNull() & context_tokens.isNotNull()
    n_resp = F.when(both, F.size(response_tokens))
    n_shared = F.when(both, F.size(F.array_intersect(response_tokens, context_tokens)))
    return n_resp.cast("int"), n_shared.cast("int")


def grounded_flag(n_response: Column, n_shared: Column, threshold: float = 0.20) -> Column:
    """1 when at least ``threshold`` of the response's words appear in the context.

    Null texts and an empty response word set give 0. The ratio is a true division
    compared with the threshold, so 1/5 meets 0.20 exactly.
    """
    ok = n_response.isNotNull() & (n_response > 0)
    ratio = F.when(ok, n_shared.cast("double") / n_response.cast("double"))
    return F.when(ok & (ratio >= F.lit(threshold)), F.lit(1)).otherwise(F.lit(0)).cast("int")


TEXT_FLAG_COLUMNS = ("response_length", "response_tokens", "shared_tokens", "is_grounded_proxy",
                     "hallucination_proxy", "overconfident_language_flag")


def with_text_flags(df: DataFrame, response: Column, context: Column | None, prefix: str = "",
                    min_length: int = 3, threshold: float = 0.20,
                    phrases: tuple[str, ...] = CERTAINTY_PHRASES) -> DataFrame:
    """Adds the per-row text proxies of one (response, context) pair as columns
    ``<prefix><name>`` for each name in :data:`TEXT_FLAG_COLUMNS`.

    The word sets are computed once, as their own columns, and every count and flag
    reads those columns, so each text is tokenised once per row.  Without a context
    the word counts and both grounding flags are null.
    """
    p = prefix
    out = df.select("*", response_length(response).cast("int").alias(f"{p}response_length"),
                    overconfidence_flag(response, phrases).alias(f"{p}overconfident_language_flag"))
    if context is None:
        null = F.lit(None).cast("int")
        return out.select("*", *[null.alias(f"{p}{n}") for n in
                                 ("response_tokens", "shared_tokens", "is_grounded_proxy", "hallucination_proxy")])
    words = out.select("*", token_set(response, min_length).alias(f"{p}_rt"), token_set(context, min_length).alias(f"{p}_ct"))
    n_resp, n_shared = grounding_counts(F.col(f"{p}_rt"), F.col(f"{p}_ct"))
    counted = words.select("*", n_resp.alias(f"{p}response_tokens"), n_shared.alias(f"{p}shared_tokens")).drop(
        f"{p}_rt", f"{p}_ct")
    grounded = grounded_flag(F.col(f"{p}response_tokens"), F.col(f"{p}shared_tokens"), threshold)
    flagged = counted.select("*", grounded.alias(f"{p}is_grounded_proxy"))
    return flagged.select("*", (F.lit(1) - F.col(f"{p}is_grounded_proxy")).cast("int").alias(f"{p}hallucination_proxy"))
