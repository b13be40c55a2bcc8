"""PII detection and masking, using only built-in Spark functions.

A regex finds candidate spans, a validator such as a checksum filters them, and context words adjust
their score. Everything runs in a single projection, so there is no shuffle. The patterns are
possessive and match only at the start of a run of their characters, which keeps matching linear
in the length of any text.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradebars.functions.arrays import let, running, running_sum
from tradebars.llm.frames import quoted_col, text_or_empty

CONTEXT_CHARACTERS = 40
CONTEXT_BONUS = 0.35
CONTEXT_PENALTY = 0.25
MIN_SCORE = 0.5

FINDINGS_TYPE = "array<struct<start:int,rank:int,end:int,kind:string,score:double>>"


@dataclass(frozen=True)
class Recognizer:
    """The detection rule for one kind of PII.

    Args:
        pattern: Regex whose leftmost, non-overlapping matches are the candidate spans. It must not
            match the empty string.
        score: Base score of a validated span, before context adjustments.
        confirm: Optional validator for the matched text. A rejected span is not searched again.
        supporting, opposing: Context words that raise or lower the score of a nearby span.
    """

    kind: str
    pattern: str
    score: float
    confirm: Callable[[Column], Column] | None = None
    supporting: Sequence[str] = ()
    opposing: Sequence[str] = ()


def passes_luhn(digits: Column) -> Column:
    def luhn_value(digit: Column, position: Column) -> Column:
        product = digit.cast("int") * (1 + position % 2)
        return product % 10 + (product > 9).cast("int")

    values = F.transform(F.split(F.reverse(digits), ""), luhn_value)
    return F.aggregate(values, F.lit(0), lambda acc, x: acc + x) % 10 == 0


def passes_mod_97(account: Column) -> Column:
    """Validate the ISO 13616 (IBAN) checksum.

    With the first four characters moved to the end and letters read as numbers (A = 10), the value
    modulo 97 must be 1.
    """

    def update_remainder(remainder: Column, value: Column) -> Column:
        return (remainder * F.when(value > 9, 100).otherwise(10) + value) % 97

    rotated = F.concat(F.substr(account, F.lit(5)), F.substring(account, 1, 4))
    values = F.transform(F.split(rotated, ""), lambda c: F.conv(c, 36, 10).cast("int"))
    return F.aggregate(values, F.lit(0), update_remainder) == 1


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _validate_checksum(
    value: Column, min_length: int, max_length: int, checksum: Callable
) -> Column:
    return let(
        value,
        lambda c: F.when(F.length(c).between(min_length, max_length), checksum(c)),
    )


def _is_valid_ip(match: Column) -> Column:
    return F.forall(F.split(match, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _iban_pattern() -> str:
    """Build the IBAN regex: country code, check digits and BBAN, unspaced or in groups of four.

    If the last group is full, a following token such as BIC or a year would match as another group
    and fail the checksum. IBANs from those countries are therefore matched at their exact length.
    """
    group = "(?: ?[A-Z0-9]{4})"
    exact = [
        f"(?<=(?:{countries.replace(' ', '|')})..){group}{{{length // 4 - 1}}}"
        for length, countries in FULL_GROUP_IBAN_COUNTRIES.items()
    ]
    any_length = f"{group}{{2,7}}(?: ?[A-Z0-9]{{1,3}})?"
    return rf"[A-Z](?<!\w.)[A-Z][0-9]{{2}}(?:{'|'.join([*exact, any_length])})(?!\w)"


# Country codes by registered IBAN length, for lengths that are multiples of four.
FULL_GROUP_IBAN_COUNTRIES = {
    16: "BE",
    20: "AT BA EE KZ LT LU MN XK",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    28: "AL AZ BY CY DO GT HU LB NI PL SV",
    32: "LC",
}

PHONE_CONTEXT_WORDS = (
    "phone",
    "telephone",
    "tel",
    "mobile",
    "cell",
    "call",
    "fax",
    "telefon",
    "teléfono",
)

# Validated spans from these recognizers reach MIN_SCORE regardless of context.
HIGH_CONFIDENCE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.85,
        supporting=("email", "mail", "contact", "courriel", "correo"),
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        0.75,
        _is_valid_ip,
        supporting=("ip", "address", "host", "server", "client"),
        opposing=("version", "release", "section"),
    ),
    Recognizer(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        0.8,
        lambda match: _validate_checksum(_extract_digits(match), 14, 19, passes_luhn),
        supporting=(
            "card",
            "visa",
            "mastercard",
            "amex",
            "credit",
            "karte",
            "carte",
            "tarjeta",
        ),
        opposing=("order", "tracking", "serial"),
    ),
    Recognizer(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        0.75,
        lambda match: F.length(_extract_digits(match)).between(10, 15),
        supporting=PHONE_CONTEXT_WORDS,
    ),
)

RECOGNIZERS = (
    *HIGH_CONFIDENCE_RECOGNIZERS,
    Recognizer(
        "iban",
        _iban_pattern(),
        0.7,
        lambda match: _validate_checksum(
            F.replace(match, F.lit(" ")), 15, 34, passes_mod_97
        ),
        supporting=("iban", "account", "bank", "konto", "compte", "cuenta"),
        opposing=("order", "tracking", "serial"),
    ),
    Recognizer(
        "ssn",
        r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        0.3,
        lambda match: ~match.rlike("^000|^666|^9|-00-|0000$"),
        supporting=("ssn", "social security"),
    ),
    Recognizer(
        "local_phone",
        r"[(0-9](?<![\w+.(-].)(?<!\+[0-9]{1,3} .)[0-9]{2,3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![\w-])",
        0.3,
        supporting=PHONE_CONTEXT_WORDS,
        opposing=("order", "tracking", "serial"),
    ),
    Recognizer(
        "access_key",
        # The published prefixes of AWS key ids and of GitHub, Slack and Stripe tokens.
        r"(?=[Agxs])(?<!\w)(?:A[KS]IA[0-9A-Z]{16}|gh[pousr]_\w{20,}+|xox[abp]-[\w-]{20,}+"
        r"|sk_live_\w{16,}+)(?!\w)",
        0.7,
        supporting=("key", "token", "secret"),
        opposing=("placeholder", "dummy"),
    ),
    Recognizer(
        "secret",
        r"(?=[pPsStTaA])(?<![A-Za-z])(?i:password|passwd|secret|token|api_?key) ?[=:] ?\S{6,}+",
        0.6,
        lambda match: match.rlike("[0-9]"),
        supporting=("login", "user", "username"),
        opposing=("placeholder", "dummy"),
    ),
)


def detect_pii(
    documents: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
    text_col: str = "text",
) -> DataFrame:
    """Add ``pii_spans``, with the ``kind``, ``start``, ``end`` and ``score`` of each finding.

    Offsets are zero-based code point positions, with an exclusive end. Spans are sorted by start,
    then by the order of ``recognizers``; spans of different kinds may overlap. A null or empty text
    has no spans. Rows are processed independently, including duplicates, and an existing
    ``pii_spans`` column is replaced.
    """
    spans = _detect_spans(text_or_empty(text_col), recognizers, min_score)
    return documents.withColumn(
        "pii_spans", F.transform(spans, lambda s: s.dropFields("rank"))
    )


def mask_pii(
    documents: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
    text_col: str = "text",
) -> DataFrame:
    """Replace each span found by ``detect_pii`` with a tag such as ``[EMAIL]``.

    Overlapping spans are merged and get the first span's tag. Null texts stay null, and all other
    content is unchanged.
    """
    text = quoted_col(text_col).cast("string")
    masked = let(
        _detect_spans(text_or_empty(text_col), recognizers, min_score),
        lambda spans: F.when(F.size(spans) > 0, _mask(text, spans)).otherwise(text),
    )
    return documents.withColumn(text_col, masked)


def _detect_spans(
    text: Column, recognizers: Sequence[Recognizer], min_score: float
) -> Column:
    spans_by_kind = [
        _apply_recognizer(text, recognizer, rank)
        for rank, recognizer in enumerate(recognizers)
    ]
    return F.sort_array(
        F.filter(F.concat(*spans_by_kind), lambda s: s["score"] >= min_score)
    )


def _apply_recognizer(text: Column, recognizer: Recognizer, rank: int) -> Column:
    """Return the validated spans for one recognizer.

    Spark returns regex matches and the gaps between them, but not their offsets, so these are
    derived from the cumulative sum of gap and match lengths.
    """

    def build_spans(matches: Column, gaps: Column, ends: Column) -> Column:
        def build_span(match: Column, i: Column) -> Column:
            context_size = F.lit(CONTEXT_CHARACTERS)
            context = F.concat_ws(
                " ", F.right(gaps[i], context_size), F.left(gaps[i + 1], context_size)
            )
            span = F.struct(
                (ends[i] - F.length(match)).alias("start"),
                F.lit(rank).alias("rank"),
                ends[i].alias("end"),
                F.lit(recognizer.kind).alias("kind"),
                _score(context, recognizer).alias("score"),
            )
            return (
                F.when(recognizer.confirm(match), span) if recognizer.confirm else span
            )

        return F.array_compact(F.transform(matches, build_span))

    def locate_matches(matches: Column, gaps: Column) -> Column:
        lengths = F.transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )
        return let(running_sum(lengths), lambda ends: build_spans(matches, gaps, ends))

    def matches_to_spans(matches: Column) -> Column:
        spans = let(
            F.split(text, recognizer.pattern),
            lambda gaps: locate_matches(matches, gaps),
        )
        return F.when(F.size(matches) > 0, spans).otherwise(
            F.array().cast(FINDINGS_TYPE)
        )

    return let(
        F.regexp_extract_all(text, F.lit(recognizer.pattern), 0), matches_to_spans
    )


def _score(context: Column, recognizer: Recognizer) -> Column:
    score = F.lit(recognizer.score)
    adjustments = (
        (recognizer.supporting, CONTEXT_BONUS),
        (recognizer.opposing, -CONTEXT_PENALTY),
    )
    for words, delta in adjustments:
        if words:
            pattern = rf"(?iU)\b(?:{'|'.join(map(re.escape, words))})\b"
            score = score + F.when(context.rlike(pattern), delta).otherwise(0.0)
    return F.round(F.least(score, F.lit(1.0)), 6)


def _mask(text: Column, spans: Column) -> Column:
    """Replace spans with tags, using fixed-width UTF-32 to slice by offset without scanning."""

    def replace_spans(utf32: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            content = F.substring(utf32, 4 * start + 1, 4 * (end - start))
            # Prepend a byte order mark for the decoder to strip, so one in the text is preserved.
            return F.decode(F.concat(F.lit(b"\x00\x00\xfe\xff"), content), "UTF-32")

        def render_gap_and_tag(span: Column, i: Column) -> Column:
            prev_end = F.when(i > 0, max_ends[i - 1]).otherwise(0)
            tag = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            return F.when(
                span["start"] >= prev_end,
                F.concat(slice_text(prev_end, span["start"]), tag),
            )

        suffix = slice_text(F.element_at(max_ends, -1), F.length(text))
        return F.concat(
            F.array_join(F.transform(spans, render_gap_and_tag), ""), suffix
        )

    return let(
        running(spans["end"], F.greatest),
        lambda max_ends: let(
            F.encode(text, "UTF-32"), lambda utf32: replace_spans(utf32, max_ends)
        ),
    )
