"""Test greedy string tiling against brute force, and leak detection on documents with injected benchmark items."""

from hypothesis import given, settings
from hypothesis import strategies as st

from isohyet.llm.decontamination import find_leaks, flag_contaminated, greedy_tiles
from isohyet.llm.text import normalised_words
from tests.builders import make_df, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_prose,
)

BENCHMARK_SCHEMA = "item_id long, text string"


def reference_greedy_tiling(
    item: list[bytes], doc: list[bytes], min_match: int
) -> list[tuple[int, int, int]]:
    item, doc, tiles = [*item, "marked"], [*doc, "taken"], []

    def match_length(i: int, j: int) -> int:
        return next(n for n, (a, b) in enumerate(zip(item[i:], doc[j:])) if a != b)

    while True:
        matches = (
            (i, j, match_length(i, j))
            for i in range(len(item))
            for j in range(len(doc))
        )
        i, j, length = max(matches, key=lambda match: match[2])
        if length < min_match:
            return tiles
        item[i : i + length], doc[j : j + length] = ["marked"] * length, [
            "taken"
        ] * length
        tiles.append((i, j, length))


@settings(max_examples=200, deadline=None)
@given(
    *[st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=25)] * 2, st.integers(1, 4)
)
def test_greedy_tiles_match_reference(item, doc, min_match):
    assert greedy_tiles(item, doc, min_match) == reference_greedy_tiling(
        item, doc, min_match
    )


def test_flags_verbatim_reordered_and_reformatted_items_but_not_fragments(spark):
    words = generate_prose(1, 30, "bb").split()
    parts = [" ".join(words[start : start + 6]) for start in range(0, 30, 6)]
    texts = {
        0: f"{generate_prose(2, 50)} {' '.join(words)} {generate_prose(3, 50)}",
        1: f" {generate_prose(4, 9)}\n".join(reversed(parts)),
        2: "“" + "”, “".join(words).upper() + "”",
        3: " ".join(parts[:3]),
        4: " ".join(words[:17]),
        5: " ".join([parts[0]] * 9),
        6: f"{EDGE_CASE_TEXTS[-1]} {' '.join(words)}",
        7: f"{generate_prose(5, 12)} one two",
        **dict(enumerate(EDGE_CASE_TEXTS, 10)),
    }
    items = [(9, " ".join(words))] * 2 + [
        (8, " ".join(words)),
        (None, generate_prose(5, 12)),
        (3, None),
        (4, "one two"),
    ]
    result_df = flag_contaminated(
        documents(spark, texts), make_df(spark, BENCHMARK_SCHEMA, items)
    )
    expected = dict.fromkeys(texts, (False, 0, None, 0)) | dict.fromkeys(
        [0, 1, 2, 6], (True, 2, 8, 1)
    )
    expected |= {3: (True, 2, 8, 0.6), 7: (True, 1, None, 1)}
    assert (
        collect_by_doc_id(result_df, "contaminated", "n_items", "item_id", "coverage")
        == expected
    )


def test_shared_item_template_causes_no_false_positives_or_negatives(spark):
    template = generate_prose(0, 12, "cc")
    items = [f"{template} {generate_prose(n, n)}" for n in range(2, 26, 3)]
    texts = [
        template,
        *items,
        *(" ".join(item.split()[:-4]) for item in items),
        *(item[30:] for item in items),
    ]
    expected = []
    for doc_id, text in enumerate(texts):
        for item_id, item in enumerate(items):
            tiles = reference_greedy_tiling(
                normalised_words(item.encode()), normalised_words(text.encode()), 5
            )
            if sum(length for _, _, length in tiles) / len(item.split()) >= 0.6:
                expected.append((doc_id, item_id, tiles))
    leaks_df = find_leaks(
        documents(spark, texts),
        make_df(spark, BENCHMARK_SCHEMA, list(enumerate(items))),
    )
    assert collect_sorted_rows(leaks_df, "doc_id", "item_id", "tiles") == expected


def test_document_containing_entire_benchmark_matches_every_item(spark):
    items = [(n, generate_prose(n, 15)) for n in range(1500)]
    docs = documents(spark, ["\n".join(text for _, text in items)])
    assert collect_by_doc_id(
        flag_contaminated(docs, make_df(spark, BENCHMARK_SCHEMA, items)),
        "n_items",
        "coverage",
    ) == {0: (1500, 1)}


def test_detects_short_items_and_items_in_languages_without_spaces(spark):
    # Synthetic benchmark questions in English, Chinese and Thai.
    short_item = "Who wrote Don Quixote?"
    thai = "เมืองหลวงของประเทศไทยชื่ออะไรและตั้งอยู่ริมแม่น้ำสายใด"
    chinese_parts = (
        "小明有十二个苹果，他送给朋友五个，又从市场买了八个",
        "请问他现在一共有多少个苹果，比原来多了几个？",
    )
    texts = [
        f"{generate_prose(1, 20)} WHO wrote “Don Quixote” {generate_prose(2, 20)}",
        f"今天的练习题如下{'，'.join(chinese_parts)}答案见下页",
        f"{chinese_parts[1]}已知{chinese_parts[0]}",
        f"คำถาม{thai}ตอบ",
        "Who wrote this? Don Quixote wrote it. Yes.",
        f"小明有十二个梨。{thai[:12]} {thai[14:28]} ก {thai[30:44]}",
    ]
    benchmark_df = make_df(
        spark,
        BENCHMARK_SCHEMA,
        list(enumerate([short_item, "，".join(chinese_parts), thai, "Yes."])),
    )
    actual = collect_by_doc_id(
        flag_contaminated(documents(spark, texts), benchmark_df), "item_id", "coverage"
    )
    assert actual == dict(
        enumerate([(0, 1), (1, 1), (1, 1), (2, 1), (None, 0), (None, 0)])
    )
    assert (4, 3) in collect_sorted_rows(
        find_leaks(documents(spark, texts), benchmark_df, min_item=1),
        "doc_id",
        "item_id",
    )
