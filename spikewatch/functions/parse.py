"""Column expressions that turn raw access-log text into typed request fields.

Everything here is built from Spark SQL functions, so parsing runs inside
whole-stage codegen on the executors; no Python runs per row.

Lines are in Apache combined format::

    IP IDENT USER [dd/MMM/yyyy:HH:mm:ss Z] "REQUEST" STATUS SIZE "REFERRER" "USER_AGENT"

The referrer and user agent are optional (common format).  A backslash inside a
quoted field escapes the next character.  Trailing spaces, tabs, carriage
returns and newlines are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A quoted field's body: plain characters and backslash escapes, written as
# an unrolled loop (runs of plain characters between escapes) with possessive
# quantifiers, which keeps long requests linear-time in Java's regex engine.
_QUOTED = r'([^"\\]*+(?:\\.[^"\\]*+)*+)'

# The whole line.  Groups: 1 ip, 2 ident, 3 user, 4 bracketed time text,
# 5 request, 6 status, 7 size, 8 a single space when referrer and agent are
# present, 9 referrer, 10 user agent.
LINE_PATTERN = (
    r'(?s)^([^ ]+) ([^ ]+) ([^ ]+) \[([^\]]*)\] "' + _QUOTED + r'" (\d{3}) (\d+|-)'
    r'(?:( )"' + _QUOTED + r'" "' + _QUOTED + r'")?[ \t\r\n]*\z'
)

# Shape of the bracketed time text; the instant itself is checked by parsing.
DATE_SHAPE = r'^\d{2}/[^/]{3}/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4}\z'

# Datetime pattern of the bracketed time text (Spark datetime pattern syntax).
TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"

# Separator of the one-pass group record.  Lines that contain it take the
# slower per-group extraction path, so every input parses correctly.
_SEP = "\u0001"
_GROUPS = 10
_RECORD = _SEP + _SEP.join(f"${i}" for i in range(1, _GROUPS + 1))

PARSED_FIELDS = (
    "ip", "date", "ts", "http", "status", "bytes", "referrer", "user_agent", "is_valid",
)


def with_parsed_request(df: DataFrame, value: str = "value", keep_layout: bool = False) -> DataFrame:
    """Add the parsed request columns of ``value`` to ``df``.

    Adds ``ip, date, ts, http, status, bytes, referrer, user_agent, is_valid``
    (and ``layout_ok`` when ``keep_layout``).  A line is valid when the whole
    line matches :data:`LINE_PATTERN` and its time text names a real instant.
    Invalid lines keep their row with ``is_valid = false`` and every parsed
    column NULL; a bad line never fails the job.

    The line is matched once: one ``regexp_replace`` rewrites a matching line
    into a separator-delimited record that ``split`` cuts into its groups.
    The three steps are separate projections so the optimizer does not inline
    the regex into every field.
    """
    v = F.col(value)
    staged = df.withColumn(
        "__rec",
        F.when(F.instr(v, _SEP) == 0, F.regexp_replace(v, F.lit(LINE_PATTERN), F.lit(_RECORD))),
    )
    staged = staged.withColumn("__g", F.split(F.col("__rec"), _SEP, -1))

    def group(i: int) -> Column:
        return F.when(
            F.col("__rec").isNull(), F.regexp_extract(v, LINE_PATTERN, i)
        ).otherwise(F.get(F.col("__g"), i))

    layout = F.coalesce(
        F.when(F.col("__rec").isNull(), v.rlike(LINE_PATTERN)).otherwise(
            F.startswith(F.col("__rec"), F.lit(_SEP))
        ),
        F.lit(False),
    )
    staged = staged.select(
        "*",
        layout.alias("__layout"),
        *[group(i).alias(f"__g{i}") for i in range(1, _GROUPS + 1)],
    ).drop("__rec", "__g")

    layout_ok = F.col("__layout")
    date_txt = F.col("__g4")
    ts = F.when(
        layout_ok & date_txt.rlike(DATE_SHAPE),
        F.try_to_timestamp(date_txt, F.lit(TIME_FORMAT)),
    )
    staged = staged.withColumn("__ts", ts)
    ok = F.col("__ts").isNotNull()
    has_tail = F.col("__g8") == " "
    out = staged.select(
        *[c for c in df.columns if c not in PARSED_FIELDS],
        F.when(ok, F.col("__g1")).alias("ip"),
        F.when(ok, date_txt).alias("date"),
        F.col("__ts").alias("ts"),
        F.when(ok, F.col("__g5")).alias("http"),
        F.when(ok, F.col("__g6").cast("int")).alias("status"),
        F.when(ok & (F.col("__g7") != "-"), F.col("__g7").try_cast("bigint")).alias("bytes"),
        F.when(ok & has_tail, F.col("__g9")).alias("referrer"),
        F.when(ok & has_tail, F.col("__g10")).alias("user_agent"),
        ok.alias("is_valid"),
        *([layout_ok.alias("layout_ok")] if keep_layout else []),
    )
    return out


def valid_rows(parsed: DataFrame, columns: Sequence[str], keep: Sequence[str] = (),
               valid: str = "is_valid") -> DataFrame:
    """The rows of ``parsed`` whose ``valid`` is true: ``keep`` plus ``columns``.

    Valid rows are emitted by a generator (``inline`` of a one-element array,
    empty for an invalid row) rather than kept by a filter.  A filter on the
    parsed validity, or a not-null filter the optimizer infers from a later
    join key, would otherwise be pushed below the parse with the line regex
    inlined into it, and each line would be matched again.  Predicates on the
    generated ``columns`` stay above the generator.  ``keep`` columns pass
    through unchanged, so a partitioning on them is preserved.
    """
    packed = F.when(F.col(valid), F.array(F.struct(*[F.col(c) for c in columns])))
    return parsed.select(*keep, F.inline(packed))


def with_request_keys(df: DataFrame, value: str = "value") -> DataFrame:
    """Add ``ip``, ``date``, ``ts`` and ``is_valid`` (the fields detection reads)."""
    parsed = with_parsed_request(df, value)
    drop = [c for c in ("http", "status", "bytes", "referrer", "user_agent") if c not in df.columns]
    return parsed.drop(*drop)


def legacy_keys(value: Column) -> tuple[Column, Column]:
    """The original service's positional keys of a raw line.

    The IP key is the text before the first space (the whole line when it has
    none).  The time key is a fixed 26-character slice that starts six
    characters after that space, shorter near the end of the line and empty
    when the line has no space.  Nothing is validated.
    """
    p = F.instr(value, " ")
    ip = F.when(p > 0, F.substring(value, F.lit(1), p - 1)).otherwise(value)
    date = F.when(p > 0, F.substring(value, p + 6, F.lit(26))).otherwise(F.lit(""))
    return ip, date


def _locate_from(sub: str, value: Column, start: Column) -> Column:
    """1-based position of ``sub`` in ``value`` at or after ``start`` (a column), 0 if absent."""
    idx = F.instr(F.substring(value, start, F.lit(1 << 30)), sub)
    return F.when(idx > 0, idx + start - 1).otherwise(F.lit(0))


LEGACY_FIELDS = ("ip", "date", "http", "response", "os")


def with_legacy_fields(df: DataFrame, value: str = "value") -> DataFrame:
    """Add the original positional slicer's fields: ``ip, date, http, response, os``.

    The old parser walks the line by offsets: the IP up to the first space, a
    fixed time slice, then the first double-quoted chunk as ``http``, the text
    between the next space and the next ``-`` minus its last two characters as
    ``response``, and everything from three characters past that ``-`` as
    ``os``.  It silently mis-slices lines whose user is not ``-`` or whose
    size or referrer differ from the common case; that is kept, since the
    purpose is parity with its past output.  An empty line gives NULLs (the old
    parser raised on it).

    Each offset is its own projection, so every step stays a small expression
    inside generated code instead of one deeply nested tree.
    """
    v = F.col(value)
    n = F.length(v)
    sp = F.instr(v, " ")
    ip, date = legacy_keys(v)
    nonempty = n > 0
    # __p0: 0-based start of the rest after the time slice.
    df = df.withColumn("__n", n).withColumn(
        "__p0", F.when(sp > 0, sp - 1).otherwise(F.col("__n") - 1) + 32)
    df = df.withColumn("__q1", _locate_from('"', v, F.col("__p0") + 1))
    df = df.withColumn("__q2", _locate_from('"', v, F.col("__q1") + 1))
    q1, q2, n = F.col("__q1"), F.col("__q2"), F.col("__n")
    df = df.withColumn("__http", F.when(q1 == 0, F.lit(""))
                       .when(q2 == 0, F.substring(v, q1 + 1, n))
                       .otherwise(F.substring(v, q1 + 1, q2 - q1 - 1)))
    df = df.withColumn("__p1", F.when((q1 == 0) | (q2 == 0), F.greatest(n, F.col("__p0"))).otherwise(q2))
    df = df.withColumn("__s1", _locate_from(" ", v, F.col("__p1") + 1))
    df = df.withColumn("__d1", _locate_from("-", v, F.col("__s1") + 1))
    s1, d1 = F.col("__s1"), F.col("__d1")
    df = df.withColumn("__chunk", F.when(s1 == 0, F.lit(""))
                       .when(d1 == 0, F.substring(v, s1 + 1, n))
                       .otherwise(F.substring(v, s1 + 1, d1 - s1 - 1)))
    chunk = F.col("__chunk")
    response = F.when(F.length(chunk) > 2, F.substring(chunk, F.lit(1), F.length(chunk) - 2)).otherwise(F.lit(""))
    p2 = F.when(s1 == 0, F.greatest(n, F.col("__p1"))).when(d1 == 0, n).otherwise(d1)
    out = {
        "ip": F.when(nonempty, ip),
        "date": F.when(nonempty, date),
        "http": F.when(nonempty, F.col("__http")),
        "response": F.when(nonempty, response),
        "os": F.when(nonempty, F.substring(v, p2 + 4, n)),
    }
    temps = [c for c in df.columns if c.startswith("__")]
    return df.withColumns(out).drop(*temps)


def decode_payload(value: Column) -> tuple[Column, Column]:
    """Decode a message payload to a line: ``(line, ok)``.

    ``ok`` is true when the payload is present and valid UTF-8; then ``line``
    is the text with one trailing newline removed.  Otherwise ``line`` is NULL.
    """
    text = value.cast("string")
    ok = F.coalesce(F.is_valid_utf8(text), F.lit(False))
    line = F.when(
        ok,
        F.when(F.endswith(text, F.lit("\n")), F.substring(text, F.lit(1), F.char_length(text) - 1))
        .otherwise(text),
    )
    return line, ok
