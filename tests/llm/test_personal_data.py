# All addresses and numbers in this file are synthetic test data.
import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import read_rows
from tests.support import assert_rows, create_df
from trailsift.llm import personal_data, queries
from trailsift.llm.disguises import OBFUSCATION_HINT_PATTERN
from trailsift.llm.personal_data import KINDS, find_pii_spans


def passes_luhn(digits):
    return (
        sum(
            int(d) if n % 2 == 0 else sum(map(int, str(2 * int(d))))
            for n, d in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda text, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda text, digits: max(map(int, text.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda text, digits: 12 <= len(digits) <= 19 and passes_luhn(digits),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda text, digits: 9 <= len(digits) <= 15),
}


def reference_pii_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


TEXT_FRAGMENTS = [
    *"a@._+-( 10é",
    "b.c",
    "@d.e",
    "256",
    "1.2",
    "0000",
    " at ",
    " dot ",
    "[at]",
    "(.)",
    "two ",
    "\u200b",
    "１",
]
TEXT_FRAGMENTS += [
    "&commat;",
    "&#49;",
    "&#11;",
    "%40",
    "_at_",
    "_dot_",
    " @ ",
    "-at-",
    "-dot-",
    "org",
    "oh ",
    "\n",
]


@settings(max_examples=600, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=4, max_size=30).map("".join))
def test_plain_spans_match_reference_and_prefilter_has_no_false_negatives(text):
    spans = find_pii_spans(text)
    assert [span[:3] for span in spans if not span.disguised] == reference_pii_spans(
        text
    )
    assert all(0 <= span.start < span.end <= len(text) for span in spans)
    assert not spans or re.search(f"[0-9@]|{OBFUSCATION_HINT_PATTERN}", text, re.ASCII)


@pytest.mark.parametrize(
    ("kind", "disguise"),
    [
        ("email", "jo [at] example [dot] org"),
        ("email", "Jo DOT Doe AT mail dot example dot org"),
        ("email", "jo(at)example.org"),
        ("email", "jo  [at]  example\n[ dot ]\r\norg"),
        ("email", "jo-at-example-dot-org"),
        ("email", "jo at my-example dot co dot uk"),
        ("email", "jo at example dot it"),
        ("email", "jo_at_example_dot_org"),
        ("email", "jo @ example.org"),
        ("email", "&#106;o&commat;example&#x2E;or&#103;"),
        ("email", "jo%40example%2Eorg"),
        ("email", "jо@еxample.org"),
        ("email", "jo＠exam\u200bple．org"),
        ("ip", "one nine two dot zero dot 2 dot seven"),
        ("ip", "192[.]0[.]2[.]7"),
        ("card", "four one one one 1111-1111 111 ONE"),
        ("card", "４１１１ １１１１ 𝟏𝟏𝟏𝟏 ١١١١"),
        ("phone", "plus one (202) five five five-zero one four two"),
        ("phone", "plus one two oh two five five five oh one Oh oh"),
    ],
)
def test_obfuscated_span_offsets_map_to_original_text(kind, disguise):
    text = f"😀 so\xadme nine\u200b words: {disguise}, and more"
    assert [
        (span.kind, text[span.start : span.end])
        for span in find_pii_spans(text)
        if span.disguised
    ] == [(kind, disguise)]


@pytest.mark.parametrize(
    "identifier",
    ["４１１１ １１１１ １１１１ １１１１", "+1 202 555 0142", "192[.]0[.]2[.]77"],
)
@pytest.mark.parametrize("sentence", ["{} two days ago", "number one {}", "{} oh well"])
def test_adjacent_number_word_does_not_affect_identifier_span(sentence, identifier):
    text = sentence.format(identifier)
    assert [text[span.start : span.end] for span in find_pii_spans(text)] == [
        identifier
    ]


@pytest.mark.parametrize(
    "text",
    [
        "meet me at home. Then at two",
        "look at example.org",
        "at the dot com party",
        "we sat at the dot com",
        "look at that dot product",
        "good at computing dot products",
        "stare at each dot on the page",
        "aim at red dot in the middle",
        "a look-at-polka-dot-dress day",
    ],
)
def test_ordinary_prose_has_no_spans(text):
    assert find_pii_spans(text) == []


def test_detects_and_redacts_pii_on_edge_cases(spark):
    long_text = "x" * 300_000 + " " + "7" * 20_000 + ".1.1.1 "
    redactions = {
        None: None,
        "": "",
        "é plain": "é plain",
        f"{long_text}a@b.c": f"{long_text}<EMAIL>",
    }
    redactions |= {"é +1 192.0.2.77 12 or jo at b dot org!": "é <PHONE> or <EMAIL>!"}
    rows = [(None, text, "clash") for text in redactions] * 2
    documents = create_df(spark, "doc_id bigint, text string, spans string", *rows)
    assert_rows(
        personal_data.redact_personal_data(documents),
        [(None, redactions[text], spans) for _, text, spans in rows],
    )
    detected = personal_data.find_personal_data(documents).collect()
    assert [[span.kind for span in row.spans] for row in detected] == [
        [],
        [],
        [],
        ["email"],
        ["phone", "ip", "email"],
    ] * 2
    assert personal_data.find_personal_data(documents.limit(0)).collect() == []


def test_personal_data_spans(spark, larger_sample_dir):
    expected = []
    for doc_id, text in read_rows(larger_sample_dir, "documents", "doc_id", "text"):
        spans = reference_pii_spans(text)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in KINDS]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    assert_rows(queries.personal_data_spans(spark, larger_sample_dir), expected)


@pytest.mark.parametrize(
    "text",
    [
        "lunch @ 12.30 today",
        "created_at_utc.max",
        "up 5%40 times",
        "Q&amp;A &#8212; done",
    ],
)
def test_ordinary_escapes_and_at_signs_are_not_flagged(text):
    assert find_pii_spans(text) == []
