"""Column expressions for motorsport rules.

Everything here returns a :class:`Column`, so the rules run inside Spark's
generated code rather than in Python workers.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Championship points for finishing positions 1 to 10; any other position scores 0.
POINTS_BY_POSITION: tuple[int, ...] = (25, 18, 15, 12, 10, 8, 6, 4, 2, 1)

# Extra point for the race winner in the title forecast.
WINNER_BONUS = 1

# Training weight per season, emphasising the newest rules era; other years weigh 1.0.
ERA_WEIGHTS: dict[int, float] = {2022: 0.6, 2023: 0.7, 2024: 0.85, 2025: 1.0, 2026: 3.0}

# Fixed numeric codes of the circuit types used by the models.
CIRCUIT_TYPE_CODES: dict[str, int] = {
    "high_downforce": 0, "power": 1, "street": 2, "technical": 3, "unknown": 4,
}

# Keyword lists of the name-based circuit classifier, checked in this order;
# a name matching none of them counts as technical.
CIRCUIT_KEYWORDS: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("street", ("Monaco", "Azerbaijan", "Singapore", "Miami", "Las Vegas", "Jeddah", "Baku")),
    ("power", ("Monza", "Spa", "Silverstone", "Austria", "Canada")),
    ("technical", ("Hungary", "Japan", "Suzuka", "COTA", "United States", "Mexico",
                   "São Paulo", "Brazil")),
    ("high_downforce", ("Bahrain", "Spain", "Barcelona", "Abu Dhabi", "Qatar", "Netherlands",
                        "Zandvoort", "Lusail")),
)
KEYWORD_DEFAULT_TYPE = "technical"

# Grand Prix name to lap-timing event name, for names that do not follow the
# "strip ' Grand Prix'" rule.
EVENT_ALIASES: dict[str, str] = {
    "Australian Grand Prix": "Australia",
    "Chinese Grand Prix": "China",
    "Japanese Grand Prix": "Japan",
    "Miami Grand Prix": "Miami",
    "Canadian Grand Prix": "Canada",
    "Monaco Grand Prix": "Monaco",
    "Barcelona Grand Prix": "Spain",
    "Austrian Grand Prix": "Austria",
    "British Grand Prix": "Great Britain",
    "Belgian Grand Prix": "Belgium",
    "Hungarian Grand Prix": "Hungary",
    "Dutch Grand Prix": "Netherlands",
    "Italian Grand Prix": "Monza",
    "Spanish Grand Prix": "Spain",
    "Azerbaijan Grand Prix": "Azerbaijan",
    "Singapore Grand Prix": "Singapore",
    "United States Grand Prix": "United States",
    "Mexico City Grand Prix": "Mexico",
    "São Paulo Grand Prix": "São Paulo",
    "Brazilian Grand Prix": "São Paulo",
    "Las Vegas Grand Prix": "Las Vegas",
    "Qatar Grand Prix": "Qatar",
    "Abu Dhabi Grand Prix": "Abu Dhabi",
    "Bahrain Grand Prix": "Bahrain",
    "Saudi Arabian Grand Prix": "Saudi Arabia",
    "Emilia Romagna Grand Prix": "Emilia Romagna",
    "Emilia-Romagna Grand Prix": "Emilia Romagna",
}


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def points_for_position(position: str | Column,
                        table: Sequence[int] = POINTS_BY_POSITION) -> Column:
    """Points scored for a finishing position; 0 outside the table, NULL stays 0."""
    pos = col_(position)
    arr = F.array(*[F.lit(float(p)) for p in table])
    return F.when(pos.between(1, len(table)), F.element_at(arr, pos)).otherwise(F.lit(0.0))


def dnf_flag(status: str | Column) -> Column:
    """1 unless the status contains 'Finished' or 'Lap' (case-sensitive); NULL is a DNF."""
    s = col_(status)
    finished = F.coalesce(s.contains("Finished") | s.contains("Lap"), F.lit(False))
    return F.when(finished, F.lit(0)).otherwise(F.lit(1))


def is_ascii_digits(text: str | Column) -> Column:
    return F.coalesce(col_(text).rlike(r"^[0-9]+\z"), F.lit(False))


def digits_to_int(text: str | Column) -> Column:
    """Integer of a text made only of ASCII digits, else NULL."""
    t = col_(text)
    return F.when(is_ascii_digits(t), t.try_cast("int"))


def text_to_int(text: str | Column) -> Column:
    """Integer of an optionally signed integer text, else NULL."""
    t = col_(text)
    return F.when(F.coalesce(t.rlike(r"^[+-]?[0-9]+\z"), F.lit(False)), t.try_cast("int"))


def text_to_double(text: str | Column) -> Column:
    return col_(text).try_cast("double")


def text_to_date(text: str | Column) -> Column:
    """Date of a text written ``YYYY-MM-DD``, else NULL."""
    t = col_(text)
    return F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), t.try_cast("date"))


def lap_text_to_seconds(text: str | Column) -> Column:
    """Seconds of a lap time written ``m:ss.fff`` or as plain seconds.

    Exactly one colon: integer minutes times 60 plus decimal seconds. No
    colon: a decimal number. Anything else (NULL, empty, DNF, ``1:2:3``) is NULL.
    """
    t = col_(text)
    number = r"[0-9]+(\.[0-9]*)?|\.[0-9]+"
    minutes_form = t.rlike(rf"^[0-9]+:({number})\z")
    seconds_form = t.rlike(rf"^({number})\z")
    minutes = F.split_part(t, F.lit(":"), F.lit(1)).try_cast("int")
    seconds = F.split_part(t, F.lit(":"), F.lit(2)).try_cast("double")
    return (F.when(minutes_form, minutes * 60 + seconds)
            .when(seconds_form, t.try_cast("double")))


def lap_label(ms: str | Column) -> Column:
    """``m:ss.fff`` label of a lap time given in whole milliseconds."""
    v = col_(ms).cast("long")
    minutes = F.floor(v / 60000)
    rem = v - minutes * 60000
    return F.format_string("%d:%02d.%03d", minutes, F.floor(rem / 1000), rem % 1000)


def keyword_circuit_type(name: str | Column,
                         keywords=CIRCUIT_KEYWORDS, default: str = KEYWORD_DEFAULT_TYPE) -> Column:
    """First keyword list with a case-insensitive substring hit wins."""
    lowered = F.lower(col_(name))
    expr = None
    for circuit_type, words in keywords:
        hit = None
        for word in words:
            cond = lowered.contains(word.lower())
            hit = cond if hit is None else (hit | cond)
        expr = F.when(hit, F.lit(circuit_type)) if expr is None else expr.when(hit, F.lit(circuit_type))
    return expr.otherwise(F.lit(default))


def circuit_type_code(circuit_type: str | Column, codes: Mapping[str, int] = CIRCUIT_TYPE_CODES) -> Column:
    t = col_(circuit_type)
    lookup = F.create_map(*[x for k, v in codes.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(lookup, t), F.lit(codes["unknown"]))


def era_weight(year: str | Column, weights: Mapping[int, float] | None = None) -> Column:
    """Training weight of a season; years outside the map weigh 1.0."""
    weights = ERA_WEIGHTS if weights is None else weights
    if not weights:
        return F.lit(1.0)
    lookup = F.create_map(*[x for k, v in weights.items() for x in (F.lit(int(k)), F.lit(float(v)))])
    return F.coalesce(F.try_element_at(lookup, col_(year)), F.lit(1.0))


def event_name(gp_name: str | Column, aliases: Mapping[str, str] = EVENT_ALIASES) -> Column:
    g = col_(gp_name)
    lookup = F.create_map(*[x for k, v in aliases.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(lookup, g), F.replace(g, F.lit(" Grand Prix"), F.lit("")))


def round_even(c: str | Column, places: int) -> Column:
    """Round half to even at ``places`` decimals, as rint(x * 10^places) / 10^places.

    Scaling first and rounding the scaled double to the nearest even integer
    is how array libraries round, so figures agree with them to the last digit.
    """
    scale = float(10 ** places)
    return F.rint(col_(c) * F.lit(scale)) / F.lit(scale)


def signed_fixed(c: str | Column, places: int = 3) -> Column:
    """Text of a number with an explicit sign and ``places`` decimals: ``+0.123``, ``-0.045``.

    Digits are rounded the way a correctly rounding formatter rounds the
    exact binary value (half to even only on exact ties), which is what
    ``format_number`` does; Java's ``%f`` instead rounds the shortest decimal
    form half up and differs on values such as 0.1235. The one value below
    the last printed digit that ``format_number`` rounds the other way is
    fixed with its own text, taken from Python's formatter.
    """
    x = col_(c)
    half_unit = 0.5 * 10 ** -places
    digits = F.regexp_replace(F.format_number(F.abs(x), places), ",", "")
    digits = F.when(F.abs(x) == F.lit(half_unit), F.lit(f"{half_unit:.{places}f}")).otherwise(digits)
    return F.concat(F.when(x < 0, F.lit("-")).otherwise(F.lit("+")), digits)


def trunc_int(c: str | Column) -> Column:
    """Truncate toward zero to an integer."""
    x = col_(c)
    return F.when(x >= 0, F.floor(x)).otherwise(F.ceil(x)).cast("int")


def nan_to_null(c: str | Column) -> Column:
    x = col_(c)
    return F.when(~F.isnan(x), x)
