# All messages in this file are synthetic test data.
import random
import re
import textwrap
from collections import Counter, defaultdict

from tests.llm.support import random_text, read_rows
from tests.support import assert_rows, executed_plan, create_df
from trailsift.llm import queries, quotes, threads

MESSAGE_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
LINK_COLUMNS = ("conv_id", "turn", "text", "position", "depth", "reply_to", "linked_by")


def test_links_replies_by_quote_and_strips_quoted_text(spark):
    long_text = random_text(0, 50_000)
    texts = [
        "Which port is it?\nAnd does the cache need warming before the first request comes in?",
        "Port 80.",
        "On Monday, Kim wrote:\n> and does the CACHE need warming\n> before the first request comes in\n\nIt does.",
        "Really? 2 > 1 ",
        "> Port 80.\r\nThanks.\r\n> never said\r\nNoted.",
        " > > Port 80.\n > Really? 2 > 1\nYes.",
        f"{'>' * 50_000} nobody\n> Written only later.\n{long_text}",
        "Written only later.",
    ]
    rows = [(1, turn, "user", text) for turn, text in enumerate(texts)]
    rows += [
        rows[1],
        (2, 0, "user", "Hello"),
        (2, 5, None, None),
        (2, None, "user", "> Port 80."),
        (None, 3, None, ""),
    ]
    rows += [(3, 1, "user", "tie"), (3, 1, "assistant", "tie")]
    messages = create_df(
        spark,
        f"{MESSAGE_SCHEMA}, position string, message int",
        *((*row, "clash", 0) for row in rows),
    )
    linked = threads.link_replies(messages)
    expected = [
        (1, 0, texts[0], 0, 0, None, None),
        (1, 1, "Port 80.", 1, 1, 0, "order"),
        (1, 3, "Really? 2 > 1 ", 2, 2, 1, "nested quote"),
        (1, 5, "Yes.", 3, 3, 3, "quote"),
        (1, 6, long_text, 4, 4, 5, "order"),
        (1, 7, "Written only later.", 5, 5, 6, "order"),
        (1, 4, "Thanks.\r\nNoted.", 6, 2, 1, "quote"),
        (1, 2, "It does.", 7, 1, 0, "quote"),
        (2, 0, "Hello", 0, 0, None, None),
        (2, 5, None, 1, 1, 0, "order"),
        (2, None, "", 2, 2, 5, "order"),
        (None, 3, "", 0, 0, None, None),
        (3, 1, "tie", 0, 0, None, None),
        (3, 1, "tie", 1, 1, 1, "order"),
    ]
    assert_rows(linked.select(*LINK_COLUMNS), expected)

    parts = threads.format_conversations(
        linked.where("conv_id = 2"), "%s: %s;", part_messages=2
    )
    assert_rows(
        parts,
        [
            (2, 0, [0, 5], [None, 0], "user: Hello;unknown: ;"),
            (2, 1, [None], [5], "user: ;"),
        ],
    )
    assert not any(
        keyword in executed_plan(parts) for keyword in ("Python", "Arrow", "Pandas")
    )


def test_code_and_comparisons_are_not_quotes(spark):
    bodies = [
        "Try this:\n```python\n>>> 1 + 1\nSam wrote:\n> 2\n```\n",
        ">= 5 to pass.\n",
        "~~~~\n~~~\n> still code\n~~~~~\nDone.",
        "Kim wrote:\n>= 3\n```\n> never closed",
    ]
    expected = {text: text for text in bodies} | {
        f"> ```\n> >= 1\n{text}": text.strip() for text in bodies
    }
    expected |= {
        f"{bodies[0]}> after the code": bodies[0].strip(),
        "```inline``` only\n> quoted": "```inline``` only",
    }
    df = create_df(spark, "text string", *zip(expected))
    assert_rows(df.select("text", quotes.strip_quotes(df.text)), expected.items())
    levels = (
        quotes.passage_hashes(df.withColumn("id", df.text), "id")
        .where("level > 0")
        .select("id", "level")
    )
    assert_rows(levels, ((text, 1) for text in expected if text not in bodies))


def reference_parents(texts):
    """Return the parent index of each message in a conversation by brute-force search of earlier messages."""

    def extract_passages(text, level):
        lines = [
            line.lstrip("> ") if line.count(">") == level else ""
            for line in text.lower().split("\n")
        ]
        sentences = re.split(r"[.!?](?=\s)|\n\n", "\n".join(lines))
        return {re.sub("[^a-z0-9]", "", part) for part in lines + sentences} - {""}

    candidates = defaultdict(list)
    for index, text in enumerate(texts):
        sources = {}
        for level in (1, 2, 3):
            scores = Counter()
            for passage in extract_passages(text, level):
                if matches := [
                    i for i in range(index) if passage in extract_passages(texts[i], 0)
                ]:
                    scores[matches[-1]] += len(passage)
            if scores:
                source = max(scores, key=lambda i: (scores[i], i))
                child = sources.get(level - 1, -1) if sources else index
                candidates[child] += [(not sources, source)] * (source < child)
                sources[level] = source
    return [
        None,
        *(
            max(candidates[index], default=(None, index - 1))[1]
            for index in range(1, len(texts))
        ),
    ]


def test_links_match_reference_for_nested_rewrapped_and_repeated_quotes(
    spark, monkeypatch
):
    monkeypatch.setattr(threads, "BLOCK_MESSAGES", 6)
    rng, rows, expected = random.Random(3), [], []
    for conv_id in range(25):
        sentences, bodies, texts = (
            [f"{random_text(rng.random(), 6).capitalize()}." for _ in range(14)],
            [],
            [],
        )
        for _ in range(rng.randint(2, 16)):
            quoted = [
                (level, rng.choice(bodies))
                for level in (3, 2, 1)
                if bodies and rng.random() < 0.55
            ]
            lines = [
                "> " * level + line
                for level, text in quoted
                for line in textwrap.wrap(text, rng.randint(15, 90))
            ]
            bodies.append(
                rng.choice(" \n").join(rng.sample(sentences, rng.randint(1, 3)))
            )
            texts.append("\n".join([*lines, bodies[-1]]))
        rows += [(conv_id, turn, "user", text) for turn, text in enumerate(texts)]
        expected += [
            (conv_id, turn, *row)
            for turn, row in enumerate(zip(bodies, reference_parents(texts)))
        ]
    linked = threads.link_replies(create_df(spark, MESSAGE_SCHEMA, *rows))
    assert_rows(linked.select("conv_id", "turn", "text", "reply_to"), expected)
    assert (
        reference_parents(["Go on.", "No.", "Go on.", "Why?", "> Go on.\nFine."])[-1]
        == 2
    )


def test_large_tree_is_traversed_depth_first(spark, as_if_huge, many_partitions):
    rng, replies = random.Random(0), defaultdict(list)
    rows = [(1, 0, "user", "Message 0")]
    for turn in range(1, 60):
        replies[parent := rng.choice([0, turn - 1, rng.randrange(turn)])].append(turn)
        rows.append((1, turn, "user", f"> Message {parent}\nMessage {turn}"))

    def walk(turn, depth):
        return [
            (turn, depth),
            *(node for reply in replies[turn] for node in walk(reply, depth + 1)),
        ]

    linked = threads.link_replies(create_df(spark, MESSAGE_SCHEMA, *rows)).select(
        "position", "turn", "depth"
    )
    assert_rows(linked, [(position, *node) for position, node in enumerate(walk(0, 0))])


def test_shallow_and_deep_trees_are_fully_traversed(spark):
    sizes = (2, 3, 4, 5, 6, 17, 18)
    rows = []
    expected = []
    for size in sizes:
        parents = [None, *range(size - 2), 0]
        rows += [
            (size, turn, "user", f"> Message {parent}\nMessage {turn}")
            for turn, parent in enumerate(parents)
        ]
        expected += [
            (size, turn, turn, 1 if parent == 0 else turn)
            for turn, parent in enumerate(parents)
        ]
    linked = threads.link_replies(create_df(spark, MESSAGE_SCHEMA, *rows))
    assert_rows(linked.select("conv_id", "turn", "position", "depth"), expected)


def test_passages_ignore_case_punctuation_and_wrapping(spark):
    texts = [
        "Ça va, Zoë?\tIt's v1.2 now! Fine",
        "Sam writes: \r\n> ÇA VA\r\n> ZOË. its V12\r\n> now\r\n>\r\n> (fine)",
    ]
    levels = quotes.passage_hashes(
        create_df(spark, "id int, text string", *enumerate(texts)), "id"
    ).collect()
    passages = {(row.id, row.level): set(row.passages) for row in levels}
    assert sorted(passage.n_chars for passage in passages[0, 0] & passages[1, 1]) == [
        4,
        7,
        9,
    ]
    assert (1, 0) not in passages


def test_empty_input_returns_no_conversations(spark):
    assert_rows(
        threads.format_conversations(
            threads.link_replies(create_df(spark, MESSAGE_SCHEMA))
        ),
        [],
    )


def test_conversations_without_quotes_preserve_order_and_text(spark, sample_dir):
    texts = defaultdict(str)
    for conv_id, _, role, text in sorted(
        read_rows(sample_dir, "conversations", *threads.MESSAGE_COLUMNS)
    ):
        texts[conv_id] += f"<|{role}|>\n{text}\n"
    assert_rows(
        queries.conversation_training_texts(spark, sample_dir).select(
            "conv_id", "text"
        ),
        texts.items(),
    )
