"""Small synthetic corpora for tests."""

from random import Random

from martloom.operators.literals import literal_table

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PAGE_SCHEMA = "page_id long, url string, html string"

# Column names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "doc",
    "text_hash",
    "fingerprint",
    "removed",
    "spans",
    "n_words",
    "found",
    "a.b",
)

SYLLABLES = {
    "north": "ska ver lund ik strom holm bja",
    "south": "ma ri to ne lia co za",
    "east": "zhy prz ść ów cze ła dź",
}


class TextGenerator(Random):
    def words(self, count, language="north"):
        syllables = SYLLABLES[language].split()
        return [
            "".join(self.choices(syllables, k=self.randint(1, 4))) for _ in range(count)
        ]

    def prose(self, count, language="north"):
        return " ".join(self.words(count, language))

    def letters(self, count):
        return "".join(self.choices("abcdefghijklmnopqrstuvwxyzé😀", k=count))


def make_edge_case_documents():
    """Return documents that cover edge cases.

    Includes null, empty, very long and duplicate texts, shared passages, and null and duplicate IDs.
    """
    generator = TextGenerator(1)
    passage = generator.prose(60)
    article = generator.prose(400, "south")
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\v\f"),
        (4, "ONE"),
        (5, "one\x1ctwo\xa0É İ \0 😀 <|endoftext|> it's\n\n 12"),
        (6, article),
        (6, article),
        (7, article),
        (8, article.upper()),
        (9, f"{article} more"),
        (10, f"{generator.prose(30)}\n{passage}\n{passage}"),
        (
            11,
            f"  {generator.prose(5, 'east')} {passage.replace(' ', '  ', 9)}\t{generator.prose(9)}",
        ),
        (11, f"{generator.prose(70, 'east')} {passage}"),
        (-(2**63), generator.prose(12)),
        (2**63 - 1, f"{generator.prose(25_000)} {passage}"),
        (12, "la " * 300),
        (13, "la " * 60),
        (None, passage),
        (None, passage),
        (None, generator.prose(55)),
    ]


def docs_table(spark, docs):
    return literal_table(spark, docs, "doc_id long, text string")


def with_conflicting_columns(spark, rows, schema):
    extra_schema = ", ".join(f"`{name}` string" for name in CONFLICTING_COLUMNS)
    return literal_table(
        spark,
        [(*row, *CONFLICTING_COLUMNS) for row in rows],
        f"{schema}, {extra_schema}",
    )


def write_corpus(spark, data_dir, docs=(), benchmark=(), labels=(), pages=()):
    """Write the four corpus tables, each with extra conflicting columns, and return the directory.

    Rows in `docs` may omit trailing columns, which are filled with nulls.
    """
    tables = {
        "documents": ([(*doc, None, None, None)[:5] for doc in docs], DOCUMENT_SCHEMA),
        "benchmark": (benchmark, "item_id long, text string"),
        "labels": (labels, "doc_id long, quality int"),
        "pages": (pages, PAGE_SCHEMA),
    }
    for name, (rows, schema) in tables.items():
        df = with_conflicting_columns(spark, rows, schema)
        df.coalesce(2).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)
