"""Pattern-based detection of email addresses, IP addresses, card numbers and phone numbers."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from voltweave.llm.spans import let, find_regex_spans


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(index % 2 == 1, doubled).otherwise(digit).cast("int")

    def has_valid_length_and_checksum(digits: Column) -> Column:
        terms = F.transform(F.split(F.reverse(digits), ""), luhn_term)
        checksum = F.aggregate(terms, F.lit(0), lambda acc, x: acc + x)
        return F.length(digits).between(14, 19) & (checksum % 10 == 0)

    return let(_extract_digits(value), has_valid_length_and_checksum)


def _is_phone_number(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(10, 15)


@dataclass(frozen=True)
class EntityKind:
    """A sensitive entity type, defined by a Java regex, a match validator and a normaliser.

    ``clue`` is a literal prefilter: texts that do not contain it are not searched.
    """

    name: str
    pattern: str
    is_valid: Callable[[Column], Column] = F.isnotnull
    normal_form: Callable[[Column], Column] = F.lower
    clue: str = ""


# The patterns never backtrack into or start inside a run of letters or digits, which avoids
# quadratic matching time and stack overflows on long runs.
IDENTIFIERS = (
    EntityKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        clue="@",
    ),
    EntityKind("ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ip_address),
    EntityKind("card", r"[0-9](?:[ -]?[0-9])++", _is_card_number, _extract_digits),
    EntityKind(
        "phone", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone_number, _extract_digits, clue="+"
    ),
)


def find_entity_spans(text: Column, kinds: Sequence[EntityKind]) -> Column:
    """Return (start, rank, end, kind, entity) for every valid match, in no particular order.

    ``rank`` is the kind's index in ``kinds``. ``entity`` is a hash of the normalised value, so the
    raw value never has to be stored.
    """

    def find_spans_for_kind(rank: int, kind: EntityKind) -> Column:
        def build_span(match: Column) -> Column:
            return F.struct(
                match["start"].alias("start"),
                F.lit(rank).alias("rank"),
                match["end"].alias("end"),
                F.lit(kind.name).alias("kind"),
                F.xxhash64(F.lit(kind.name), kind.normal_form(match["value"])).alias(
                    "entity"
                ),
            )

        matches = find_regex_spans(
            F.when(text.contains(kind.clue), text).otherwise(""), kind.pattern
        )
        return F.transform(
            F.filter(matches, lambda match: kind.is_valid(match["value"])), build_span
        )

    return F.concat(
        *(find_spans_for_kind(rank, kind) for rank, kind in enumerate(kinds))
    )
