from collections import Counter

from geoseason.llm.line_dedup import drop_common_lines
from tests.llm.corpora import DOCS_DDL, EDGE_CASE_ROWS, lowercase_ascii, generate_prose


def brute_force_line_dedup(rows, min_documents):
    def normalise(line):
        return lowercase_ascii(line).strip(" \t\n\x0b\x0c\r")

    doc_frequency = Counter(
        key
        for _, text in set(rows)
        for key in set(map(normalise, (text or "").split("\n")))
    )
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if not normalise(line) or doc_frequency[normalise(line)] < min_documents
        ]
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def test_threshold_uses_document_frequency_not_occurrence_count(table):
    rows = [
        (1, "Menu\nmine\nmine\nmine\n\nÉ"),
        (2, "x\n  MENU\t\n\né"),
        (3, "menu\r"),
        (4, "\nÉ"),
    ]
    cleaned = dict(drop_common_lines(table(rows, DOCS_DDL), min_documents=3).collect())
    assert cleaned == {1: "mine\nmine\nmine\n\nÉ", 2: "x\n\né", 3: "", 4: "\nÉ"}


def test_matches_brute_force_with_hot_key_and_edge_cases(table, any_size):
    rows = [
        (n, f"Accept cookies\n{generate_prose(n, 30)}\nfooter {n % 25}\n")
        for n in range(60)
    ] + EDGE_CASE_ROWS
    cleaned_df = drop_common_lines(
        table(rows, DOCS_DDL).repartition(5), 2, with_counts=True
    )
    assert Counter(cleaned_df.collect()) == Counter(brute_force_line_dedup(rows, 2))


def test_very_long_text_is_fully_deduplicated(table):
    rows = [(1, "".join(f"line {n}\nadvert\n" for n in range(60_000))), (2, "Advert")]
    cleaned_df = drop_common_lines(table(rows, DOCS_DDL), 2, with_counts=True)
    assert Counter(cleaned_df.collect()) == Counter(brute_force_line_dedup(rows, 2))


def test_keeps_lines_shorter_than_min_length(table):
    cleaned_df = drop_common_lines(
        table([(1, "}\nlong"), (2, "}\nlong")], DOCS_DDL), 2, min_length=2
    )
    assert dict(cleaned_df.collect()) == {1: "}", 2: "}"}


def test_preserves_extra_columns_regardless_of_name(table):
    schema = (
        f"{DOCS_DDL}, row int, doc int, lines int, dropped int, `a.b` int, n_lines int"
    )
    docs_df = table([(n, f"shared\n{n}", 1, 2, 3, 4, 5, 6) for n in range(2)], schema)
    expected = [(n, str(n), 1, 2, 3, 4, 5, 6) for n in range(2)]
    assert sorted(drop_common_lines(docs_df, 2).collect()) == expected
    assert drop_common_lines(docs_df, 2, with_counts=True).first()[-2:] == (2, 1)


def test_empty_input_returns_no_rows(table):
    assert drop_common_lines(table([], DOCS_DDL)).count() == 0
