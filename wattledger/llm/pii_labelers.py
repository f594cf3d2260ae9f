"""PII type definitions and the labeling functions that vote on candidate spans.

Labeling functions and features are SQL expressions over a candidate's `kind`, `value` and `digits`, the text
`before` and `after` it, and `is_valid`, which indicates whether it passes its type's validation check.

The patterns use possessive quantifiers to avoid backtracking, and only start at the beginning of a run of their
leading characters. The matches are the same, but time stays linear and stack depth constant on a megabyte of
digits or letters.
"""

from dataclasses import dataclass

from wattledger.llm.weak_supervision import LabelingFunction

# Gazetteers: common given names, top-level domains, card issuer prefixes and API key prefixes.
GIVEN_NAMES = (
    "Ahmed",
    "Alice",
    "Andrew",
    "Barbara",
    "Carlos",
    "Charles",
    "Daniel",
    "David",
    "Elizabeth",
    "Emily",
    "Fatima",
    "George",
    "James",
    "Jennifer",
    "Jessica",
    "John",
    "Joseph",
    "Juan",
    "Julia",
    "Klaus",
    "Linda",
    "Maria",
    "Mary",
    "Matthew",
    "Michael",
    "Mohammed",
    "Patricia",
    "Peter",
    "Pierre",
    "Priya",
    "Richard",
    "Robert",
    "Sarah",
    "Sophie",
    "Susan",
    "Thomas",
    "William",
)
TOP_LEVEL_DOMAINS = ("com", "de", "edu", "es", "fr", "gov", "io", "net", "org", "uk")
CARD_PREFIXES = ("34", "37", "4", "51", "52", "53", "54", "55", "6011", "65")
KEY_PREFIXES = ("AKIA", "AIza", "ghp_", "glpat-", "sk-", "sk_live_", "xoxb-", "xoxp-")
STREET_TYPES = ("Avenue", "Boulevard", "Drive", "Lane", "Road", "Street")
TITLES = ("Dr", "Mr", "Mrs", "Ms", "Prof")

_LUHN_SUM_SQL = (
    "aggregate(sequence(1, length(digits)), 0, (total, place) -> total + int(IF(place % 2 = 1,"
    " substr(digits, -place, 1), translate(substr(digits, -place, 1), '123456789', '246813579'))))"
)


def _regex_alternation(words: tuple[str, ...]) -> str:
    return f"(?:{'|'.join(words)})"


@dataclass(frozen=True)
class PiiType:
    """A PII type and its detection rules.

    Attributes:
        pattern: Regex whose leftmost, non-overlapping matches are the candidates.
        check: SQL predicate that a well-formed candidate satisfies.
        cues: Context keywords that indicate this type when they precede a candidate.
        is_base: Whether a candidate that passes the check is always reported, regardless of the votes.
    """

    name: str
    pattern: str
    check: str
    cues: tuple[str, ...]
    is_base: bool = False


PII_TYPES = (
    PiiType(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "true",
        ("contact", "e-?mail", "mailto", "write"),
        is_base=True,
    ),
    PiiType(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        "forall(split(value, '[.]'), part -> double(part) <= 255)",
        ("address", "client", "host", "ip", "server"),
        is_base=True,
    ),
    PiiType(
        "card",
        r"[0-9](?:[\x20-]?[0-9]){12,}+",
        f"IF(length(digits) BETWEEN 14 AND 19, {_LUHN_SUM_SQL} % 10 = 0, false)",
        ("amex", "card", "credit", "mastercard", "visa"),
        is_base=True,
    ),
    PiiType(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        "length(digits) BETWEEN 10 AND 15",
        ("call", "fax", "mobile", "phone", "tel"),
        is_base=True,
    ),
    PiiType(
        "local_phone",
        r"[(0-9](?<![\w+.-].)(?:(?<=\()[0-9]{3}\)\x20?|(?<!\()[0-9]{2}[.-])[0-9]{3}[.-][0-9]{4}(?![.-]?\w)",
        "digits RLIKE '^[2-9]'",
        ("call", "fax", "mobile", "phone", "tel"),
    ),
    PiiType(
        "national_id",
        r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?!-?\w)",
        "NOT value RLIKE '^(000|666|9)|-00-|-0000'",
        ("social security", "ssn", "taxpayer"),
    ),
    PiiType(
        "secret",
        r"(?<![\w-])(?=[\w-]{20})(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]++",
        "length(value) >= 32 AND value RLIKE '[A-Za-z0-9]{16}' AND size(array_distinct(split(value, ''))) >= 10",
        ("auth", "bearer", "key", "password", "secret", "token"),
    ),
    PiiType(
        "name",
        rf"[A-Z](?<!\p{{L}}.)(?:(?<=\b{_regex_alternation(TITLES)}\.?\x20.)\p{{Ll}}++(?:\x20\p{{Lu}}\p{{Ll}}++)?"
        rf"|[a-z]++(?=\x20\p{{Lu}})(?<={_regex_alternation(GIVEN_NAMES)})\x20\p{{Lu}}\p{{Ll}}++)",
        "contains(value, ' ')",
        (*map(str.lower, TITLES), "dear", "name", "regards", "signed"),
    ),
    PiiType(
        "address",
        rf"[1-9](?<!\w.)[0-9]{{0,4}}(?:\x20\p{{Lu}}\p{{Ll}}++){{1,3}}?\x20{_regex_alternation(STREET_TYPES)}\b",
        "true",
        ("address", "lives?", "ship"),
    ),
)

BASE_PII_TYPES = tuple(pii_type.name for pii_type in PII_TYPES if pii_type.is_base)

_HAS_CONTEXT_CUE_SQL = " OR ".join(
    rf"kind = '{pii_type.name}' AND before RLIKE r'(?i)(?<![a-z]){_regex_alternation(pii_type.cues)}(?![a-z])'"
    for pii_type in PII_TYPES
)

LABELERS = (
    LabelingFunction(
        "regex_well_formed", 0.9, yes="is_valid", no="kind NOT IN ('name', 'secret')"
    ),
    LabelingFunction(
        "regex_grouped_digits",
        0.6,
        yes="kind = 'card' AND value RLIKE '^[0-9]{4}([ -][0-9]{4}){3}$'",
    ),
    LabelingFunction(
        "regex_placeholder",
        0.9,
        no=r"digits RLIKE r'^(.)\1{7}|12345678' OR contains(lower(value), 'xxxx')",
    ),
    LabelingFunction(
        "regex_joined_words",
        0.9,
        no="kind = 'secret' AND value RLIKE '[a-z]{3}[_-][a-z]++[_-][a-z]{3}'",
    ),
    LabelingFunction(
        "gazetteer_given_name",
        0.8,
        yes=f"kind = 'name' AND value RLIKE '^{_regex_alternation(GIVEN_NAMES)} '",
    ),
    LabelingFunction(
        "gazetteer_domain",
        0.7,
        yes=f"kind = 'email' AND lower(value) RLIKE '[.]{_regex_alternation(TOP_LEVEL_DOMAINS)}$'",
        no="kind = 'email'",
    ),
    LabelingFunction(
        "gazetteer_card_issuer",
        0.65,
        yes=f"kind = 'card' AND digits RLIKE '^{_regex_alternation(CARD_PREFIXES)}'",
        no="kind = 'card'",
    ),
    LabelingFunction(
        "gazetteer_key_prefix",
        0.9,
        yes=f"kind = 'secret' AND value RLIKE '^{_regex_alternation(KEY_PREFIXES)}'",
    ),
    LabelingFunction("context_announced", 0.9, yes=_HAS_CONTEXT_CUE_SQL),
    LabelingFunction(
        "context_assigned",
        0.7,
        yes=r"before RLIKE r'[=:] ?[\x22\x27]$' AND after RLIKE r'^[\x22\x27]'",
    ),
    LabelingFunction(
        "context_impersonal",
        0.95,
        no=r"before RLIKE r'(?i)\b(checksum|commit|invoice|isbn|md5|order|serial|sha-?[0-9]+|version)\b'",
    ),
)

FEATURES = {
    f"is_{pii_type.name}": f"kind = '{pii_type.name}'" for pii_type in PII_TYPES
} | {
    "has_separators": "value RLIKE '[ ().-]'",
    "is_long": "length(value) > 24",
    "touches_word": r"before RLIKE r'\w\z' OR after RLIKE r'^\w'",
    "in_path": r"before RLIKE r'/\z' OR after RLIKE '^/'",
}
