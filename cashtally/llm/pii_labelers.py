"""PII candidate patterns and the noisy labeling functions that vote on each candidate.

A labeler returns 1 (positive), -1 (negative) or 0 (abstain). Patterns use possessive quantifiers
and match only from the start of a run, so long runs take linear time and do not grow the stack.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from cashtally.llm.spans import let

CONTEXT_CHARACTERS = 32
LABELERS = ("regex", "gazetteer", "cue", "boundary")

# Gazetteers. Major personal email providers, and role-based mailbox names.
MAIL_PROVIDERS = "aol gmail gmx hotmail icloud orange outlook proton web yahoo".split()
ROLE_MAILBOXES = (
    "admin info no-reply noreply postmaster sales support webmaster".split()
)
# Non-identifying IP ranges: private, loopback, link-local, multicast and reserved.
NON_ROUTABLE_NETWORKS = (
    r"0|10|127|169\.254|172\.(?:1[6-9]|2\d|3[01])|192\.168|22[4-9]|2[3-5]\d"
)
# Issuer (IIN) prefixes of the major card networks.
CARD_PREFIXES = "22 23 24 25 26 27 34 35 36 37 4 51 52 53 54 55 6011 62 65".split()
# Calling codes of populous countries, and North American toll-free area codes.
CALLING_CODES = (
    "1 7 20 27 31 33 34 39 41 44 48 49 52 54 55 57 61 62 81 82 86 90 91 92 234".split()
)
TOLL_FREE_CODES = "800 833 844 855 866 877 888".split()
# Area numbers that are never assigned in US Social Security numbers.
INVALID_SSN_AREAS = r"000|666|9\d\d"
# Common given names in English, French, German and Spanish.
GIVEN_NAMES = """
    Alice Ana Andreas Anna Anne Antonio Barbara Carlos Carmen Catherine Charles Claire Daniel David
    Elena Elizabeth Emily Emma Francisco Hans Isabel Isabelle James Jane Javier Jean Jennifer John
    José Joseph Juan Julia Klaus Laura Linda Luis Manuel Maria María Marie Mark Mary Michael Michel
    Monika Nathalie Nicolas Patricia Paul Peter Petra Philippe Pierre Richard Robert Sabine Sarah
    Sophie Stefan Susan Thomas Ursula William Wolfgang
""".split()
# Words indicating that a proper name refers to a place or an organisation.
NON_PERSON_WORDS = """
    Airport Avenue Bank City College Company Foundation Hospital Hotel Inc Institute License Ltd
    Museum Park River Road School Station Street University
""".split()
# Honorifics and salutations that precede a name.
TITLES = "Dear Doctor Dr Frau Herr Madame Miss Mme Monsieur Mr Mrs Ms Prof Señor Señora".split()

_NUMBER_CUES = (
    "build|id|invoice|isbn|order|ref|release|section|serial|sku|tracking|v|version"
)
_PHONE_CUES = "call|cell|fax|mobile|phone|tel|telefon|teléfono|téléphone"
_CAPITALISED = r"\p{Lu}\p{Ll}++"
_OCTET = r"0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})"


@dataclass(frozen=True)
class PiiKind:
    """Detection rules for one kind of PII.

    Matches of `pattern` that pass `plausible` become candidates. For a `base` kind, candidates that
    pass `well_formed` are reported regardless of the votes. `listed` and `excepted` are positive
    and negative gazetteer regexes applied to the match. `cues` and `counter_cues` are positive and
    negative context words that may precede it. Texts without the substring `needs` are skipped.
    """

    name: str
    pattern: str
    well_formed: Callable[[Column], Column]
    cues: str
    counter_cues: str = _NUMBER_CUES
    listed: str | None = None
    excepted: str | None = None
    plausible: Callable[[Column], Column] = F.isnotnull
    needs: str = ""
    base: bool = False

    def votes(self, match: Column, well_formed: Column) -> Column:
        """Return the votes on one match from `regex_matches`, in `LABELERS` order."""
        return F.array(
            _vote(well_formed, ~well_formed),
            _vote(
                _matches_pattern(match.value, self.listed),
                _matches_pattern(match.value, self.excepted),
            ),
            _vote(
                _has_preceding_cue(match.before, self.cues),
                _has_preceding_cue(match.before, self.counter_cues),
            ),
            _vote(
                F.lit(False),
                match.before.rlike(r"[\w/=#]\z") | match.after.rlike(r"^[\w/]"),
            ),
        )


def _vote(is_positive: Column, is_negative: Column) -> Column:
    return F.when(is_negative, -1).when(is_positive, 1).otherwise(0)


def _matches_pattern(value: Column, pattern: str | None) -> Column:
    return value.rlike(pattern) if pattern else F.lit(False)


def _has_preceding_cue(left_context: Column, cues: str) -> Column:
    """Check whether either of the last two words of `left_context` is a cue."""
    return left_context.rlike(rf"(?iU)\b(?:{cues})\b\W*+(?:\w++\W*+)?\z")


def _regex_alternation(words: list[str]) -> str:
    return f"(?:{'|'.join(words)})"


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _digit_count_between(
    min_digits: int, max_digits: int
) -> Callable[[Column], Column]:
    return lambda value: F.length(_extract_digits(value)).between(
        min_digits, max_digits
    )


def _passes_luhn(value: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (1 + index % 2)
        return F.when(product > 9, product - 9).otherwise(product)

    weighted_digits = F.transform(
        F.regexp_extract_all(F.reverse(value), F.lit("[0-9]"), 0), weight_digit
    )
    return F.aggregate(weighted_digits, F.lit(0), lambda acc, x: acc + x) % 10 == 0


def _check_name_format(value: Column) -> Column:
    """Return false if a word repeats, true if there is a middle initial, else null (abstain)."""
    has_repeated_word = let(
        F.split(value, " "), lambda words: F.array_distinct(words) != words
    )
    return F.when(has_repeated_word, False).when(value.contains(". "), True)


PII_KINDS = (
    PiiKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        well_formed=F.isnotnull,
        cues="contact|correo|courriel|e-mail|email|mail|mailto",
        listed=rf"(?i)@{_regex_alternation(MAIL_PROVIDERS)}\.",
        excepted=rf"(?i)^{_regex_alternation(ROLE_MAILBOXES)}@",
        needs="@",
        base=True,
    ),
    PiiKind(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        well_formed=lambda value: value.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"),
        cues="address|client|host|ip|login",
        excepted=rf"^(?:{NON_ROUTABLE_NETWORKS})\.",
        base=True,
    ),
    PiiKind(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        well_formed=_passes_luhn,
        cues="amex|card|carte|karte|kreditkarte|mastercard|tarjeta|visa",
        listed=f"^{_regex_alternation(CARD_PREFIXES)}",
        excepted=f"^(?!{_regex_alternation(CARD_PREFIXES)})",
        plausible=_digit_count_between(13, 19),
        base=True,
    ),
    PiiKind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        well_formed=_digit_count_between(9, 15),
        cues=_PHONE_CUES,
        listed=rf"^\+{_regex_alternation(CALLING_CODES)}\D",
        plausible=_digit_count_between(7, 20),
        base=True,
    ),
    PiiKind(
        "local_phone",
        r"[(0-9](?<![0-9+].|[0-9][ .-].)[0-9]{2,3}+\)?+[ .-][0-9]{3}[ .-][0-9]{4}(?![ .-]?[0-9])",
        well_formed=lambda value: value.rlike(
            r"^(?:\([2-9]\d\d\) |[2-9]\d\d[.-])[2-9]\d\d[.-]"
        ),
        cues=_PHONE_CUES,
        excepted=rf"^\(?{_regex_alternation(TOLL_FREE_CODES)}",
    ),
    PiiKind(
        "social_security",
        r"[0-9](?<![0-9-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?!-?[0-9])",
        well_formed=lambda value: ~value.rlike("-00-|-0000"),
        cues="security|ssn",
        excepted=f"^(?:{INVALID_SSN_AREAS})",
    ),
    PiiKind(
        "name",
        rf"\p{{Lu}}(?<!\p{{L}}.)\p{{Ll}}++(?= \p{{Lu}})(?<!{_regex_alternation(TITLES)})"
        rf"(?: \p{{Lu}}\.)?+(?: {_CAPITALISED}){{1,2}}+",
        well_formed=_check_name_format,
        cues="|".join([*TITLES, "author", "name", "regards", "signed"]),
        counter_cues="a|an|das|der|die|el|la|le|les|the",
        listed=f"^{_regex_alternation(GIVEN_NAMES)} ",
        excepted=rf"\b{_regex_alternation(NON_PERSON_WORDS)}\b",
    ),
)
