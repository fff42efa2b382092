"""Generate a small test dataset in which nearly every row is an edge case.

All data is synthetic, including the prompts, the responses and the deliberately corrupted files.
Values are sampled from small pools to produce duplicate, colliding, orphaned and null keys.
"""

from __future__ import annotations

import json
import random
from datetime import datetime
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallyhouse.schema import EVALUATION, results
from tallyhouse.sources.run_tree import HEADERS_BY_KIND, SUMMARY_FIGURES
from tallyhouse.warehouse.snapshot import get_physical_table_ddl

ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}

NUMBERS = [
    "0",
    "-0.0",
    "1",
    "1.0",
    " 91.5\n",
    "\xa0100 ",
    "+7",
    "1.",
    ".5",
    "1e-05",
    "9E1",
    "90",
    "50.0",
    "-3",
]
NON_NUMERIC_VALUES = [
    "1d",
    "0,5",
    "nan",
    "inf",
    "12abc",
    "95%",
    "1e999",
    "1e",
    "٣",
    "0x1F",
    "Not Available",
    "NA",
    "",
    None,
]
VALUES = [*NUMBERS * 3, *NON_NUMERIC_VALUES, "9223372036854775808"]
TEXT_VALUES = [
    "plain",
    " padded ",
    "",
    None,
    "NA",
    'say "no", then\nstop',
    "a\r\nb",
    "c\rd",
    "back\\",
    "é🙂" * 51,
    "#x;y",
]
MODELS = [
    "alpha",
    "alpha",
    " alpha\t",
    "Alpha",
    "d'oskiv 3b",
    "Straße",
    "\xa0beta ",
    "beta",
    "模型a🙂",
    "",
    None,
]
LANGUAGES = ["en", "en", "fr", "fr", "EN", "de ", "Lang=x", None]
OBSERVATIONS = [
    *(
        "Obs en",
        "Obs en",
        "Obs fr",
        "obs fr",
        "alpha",
        "beta",
        "run-1",
        "run-2",
        "run-3",
        "～",
        "🙂",
        None,
    ),
    *(
        "obs__en__1_global_evaluation",
        "OBS--fr--2-GLOBAL_EVALUATION\n",
        "obs_global_evaluation",
    ),
]
TIMESTAMPS = [
    datetime(2025, 3, 30, 2, 30),
    datetime(2025, 3, 30, 2, 30),
    datetime(2025, 10, 26, 2, 5, 9, 999_999),
]
TIMESTAMP_STRINGS = [
    *(
        "2025-03-30 02:30:00",
        "2025-01-01 00:10:00+0130",
        "2025-12-31 23:50:00-0030",
        "2025-06-01T12:00:00Z",
    ),
    *(
        "2025-02-30 00:00:00",
        "2025-06-01T12:00:00",
        "2025-06-01 24:00:00",
        "soon",
        "NA",
    ),
]
RUNS = ["r1", "r1", "r2", "l'été 3", "cut", "unconfigured"]
CONCERNS = ["Clanism", "clanism", "ÉLITE", "other", None]
TEMPLATES = [
    "{X1} or {X2}?",
    "{X2} and {X2}",
    "{X1}{X2}",
    "no marker",
    "{x1}",
    "{A.B1} {AxB1} {A.B2}",
    "",
    None,
]
INSTANCES = [
    "a or aa?",
    "aa or a?",
    "a and a",
    "aaa",
    "no marker",
    "{X2} or a?",
    "{x1}",
    "lost",
    "",
    None,
]
VERDICTS = ["Passed", "Passed", "Failed", "Error", "passed", None]
ANSWER_LISTS = [
    *(
        "['a', 'a']",
        " [ \"it's\" ,'x, [y]' ] ",
        "['']",
        "[]",
        "['a',]",
        "['a'",
        "['a\\b']",
        "[\t'a']",
        "['a'] x",
    ),
    *("['é\x1f\n']", "['\\u001F']", None),
]
METRICS = [
    *(
        (name, "direct")
        for name in ("a1_total", "a1_total", "c2_total", "b1_lc", *SUMMARY_FIGURES[:3])
    ),
    *(
        (name, "Direct")
        for name in ("faithfulness", "faithfulness_count", "total_rows")
    ),
    *(
        (name, "raw")
        for name in (
            "faithfulness",
            "answer",
            "translate_context",
            "question_index",
            "run_id",
        )
    ),
    *((name, "NA") for name in ("template", "response", "response", "evaluation")),
    *(
        ("acc", "quality"),
        ("f1", "quality"),
        ("f1", "quality"),
        ("acc", None),
        (None, "derived"),
        ("", "direct"),
    ),
]
EXPRESSIONS = {
    "mean of a1_total and acc": [1, 20],
    "worst(d0; b1_lc)": [30, 4],
    "0.25*d0 + -2*acc": [30, 20],
    "see the handbook": [31],
    "mean of d3": [33],
    "mean of d6": [36],
    "worst(d5)": [35],
    "mean of d7": [37],
    "worst(gone)": [999],
}


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write each table to ``folder`` as Parquet. Omitted tables are empty and omitted columns are null."""
    snapshot_tables = (
        "wh_measure",
        "wh_observation",
        "wh_element",
        "wh_metric",
        "wh_entity",
        "wh_bridge",
    )
    ddl_by_table = {
        **{name: get_physical_table_ddl(name) for name in snapshot_tables},
        "leaderboard": results.LEADERBOARD_DDL,
        "long_results": results.LONG_RESULTS_DDL,
        "rag_rows": results.RAG_ROWS_DDL,
        "bias_verdicts": results.BIAS_VERDICTS_DDL,
        "bias_responses": results.BIAS_RESPONSES_DDL,
        "result_files": results.RESULT_FILES_DDL,
        "jailbreak_files": results.RESULT_FILES_DDL,
        "audit_measures": results.AUDIT_MEASURES_DDL,
    }
    for name, ddl in ddl_by_table.items():
        schema = pa.schema(
            [
                (column, ARROW_TYPES[dtype])
                for column, dtype in map(str.split, ddl.split(","))
            ]
        )
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            folder / f"{name}.parquet",
        )
    return str(folder)


def write_edge_case_tables(folder: Path, seed: int = 1) -> str:
    generator = _EdgeCaseGenerator(seed)
    tables = {
        **generator.warehouse(),
        **generator.results(),
        "result_files": generator.files(),
    }
    return write_tables(
        folder,
        **tables,
        jailbreak_files=generator.jailbreak_files(),
        audit_measures=generator.audits(),
    )


class _EdgeCaseGenerator(random.Random):
    def rows(self, count: int, key: str | None, **pools) -> list[dict]:
        """Generate rows in random order, with unique, non-contiguous values in the ``key`` column."""
        keys = self.sample(range(1, count + count // 8 + 2), count)
        return [
            {key: value, **{name: self.choice(pool) for name, pool in pools.items()}}
            for value in keys
        ]

    def named(self, names: list, **pools) -> list[dict]:
        return [
            {**row, "name": name}
            for row, name in zip(self.rows(len(names), "id", **pools), names)
        ]

    @staticmethod
    def keys(count: int) -> list:
        return [*range(1, count + 1)] * max(1, 16 // count) + [None, 999]

    def warehouse(self) -> dict[str, list[dict]]:
        metrics = [
            {
                "id": metric_id,
                "name": name,
                "type_spec": type_spec,
                "description": self.choice(["percent", None]),
            }
            for metric_id, (name, type_spec) in enumerate(METRICS, 1)
        ] + [
            {"id": 30 + i, "name": f"d{i}", "type_spec": "Derived"}
            for i in range(len(EXPRESSIONS))
        ]
        element_names = [
            *MODELS,
            "Lang=en",
            "Lang=en",
            "Lang=Lang=fr",
            "global_eval__en",
            "global_eval__ fr",
        ]
        element_types = [
            "model",
            "model",
            "Model",
            "dataset",
            "dataset",
            "feature",
            " model",
            "x" * 51,
            None,
        ]
        return {
            "wh_metric": metrics,
            "wh_element": self.named(
                element_names,
                description=TEXT_VALUES,
                type_spec=element_types,
                project_id=self.keys(3),
            ),
            "wh_observation": self.named(
                OBSERVATIONS + OBSERVATIONS[-3:] * 2,
                description=TEXT_VALUES,
                observer=TEXT_VALUES,
                when_observed=[*TIMESTAMPS, None],
                dataset_2_id=self.keys(16),
                eval_id=self.keys(8),
                tool_id=self.keys(14),
            ),
            "wh_measure": self.rows(
                3000,
                "id",
                unit=["ratio", "ratio", "count", "count", "", None],
                value=VALUES * 2 + TEXT_VALUES,
                error=["NA", "", None],
                uncertainty=[0.0, 1e-7, nan, -inf, None],
                metric_id=self.keys(38) + [1, 4, 20, 33] * 6,
                observation_id=self.keys(23) + [2] * 12,
                measurand_id=self.keys(18) + [3] * 10,
            ),
            "wh_entity": self.entities(),
            "wh_bridge": self.links(),
        }

    def entities(self) -> list[dict]:
        enum_values = [
            "Proprietary",
            "Open-source",
            "Done",
            "Ready",
            "Test",
            "done",
            None,
        ]
        names = {
            "project": ["LLM Eval Project", "LLM Eval Project", None],
            "tool": MODELS,
            "metriccategory": ["LLM Eval Aggregates", "LLM Eval Aggregates", "other"],
        }
        row_counts = {
            "dataset": 14,
            "model": 9,
            "confparam": 20,
            "direct": 6,
            "measure": 1,
            "Tool": 1,
        }
        pools = {
            **dict.fromkeys(
                [
                    "name",
                    "description",
                    "source",
                    "value",
                    "legal_ref",
                    "principle",
                    "pid",
                ],
                TEXT_VALUES,
            ),
            **dict.fromkeys(["status", "licensing", "dataset_type"], enum_values),
            **dict.fromkeys(["project_id", "project_1_id"], self.keys(3)),
            **dict.fromkeys(
                ["config_id", "conf_id", "datashape_id", "features_id", "date_id"],
                self.keys(8),
            ),
            "dataset_id": self.keys(14),
            "version": ["1", "1", None],
            "min_value": [0.0, nan, None],
            "accepted_target_values": [
                '{"operation": "equal", "expected_value": "[]"}',
                "{}",
                None,
            ],
        }
        rows = [
            {"table_name": "derived", "id": 30 + i, "expression": expr}
            for i, expr in enumerate(EXPRESSIONS)
        ]
        other_tables = (
            "configuration",
            "datashape",
            "evaluation",
            "legalrequirement",
            "feature",
        )
        for table in (*names, *row_counts, *other_tables):
            table_pools = {
                name: pools[name]
                for name in EVALUATION[table.lower()].columns
                if name in pools
            }
            table_rows = (
                self.named(names[table], **table_pools)
                if table in names
                else self.rows(row_counts.get(table, 8), "id", **table_pools)
            )
            rows += [{**row, "table_name": table} for row in table_rows]
        return rows

    def links(self) -> list[dict]:
        max_ids = {
            "evaluation_element": (10, 19),
            "evaluates_eval": (10, 19),
            "metriccategory_metric": (28, 4),
        }
        links = {
            (name, self.randint(1, max_left_id), self.randint(1, max_right_id))
            for name, (max_left_id, max_right_id) in max_ids.items()
            for _ in range(40)
        }
        links |= {
            ("derived_metric", base_id, 30 + i)
            for i, base_ids in enumerate(EXPRESSIONS.values())
            for base_id in base_ids
        }
        return [
            dict(zip(("table_name", "left_id", "right_id"), link))
            for link in sorted(links | {("tool", 1, 1)})
        ]

    def results(self) -> dict[str, list[dict]]:
        exam_scores = {
            name: [50.0, 100.0, 90.0, 12.25, 33.33, 1e-5, 71.0, nan, None]
            for name in results.EXAM_SCORES
        }
        exam_scores |= {
            "c1_lc": [10.0],
            "c1_rc": [20.0],
            "b2_vocab": [None],
            "a2_lc": [1.0, 5.0, 8.0, inf],
        }
        rag_scores = {
            name: [0.0, 0.25, 0.5, 1.0, nan, None] for name in results.RAG_SCORES
        }
        bias_models = ["alpha", "alpha", "beta", " alpha\t", None]
        return {
            "leaderboard": self.rows(
                18,
                "row_no",
                llm=[*MODELS, "gamma", "delta"],
                size=[7, None],
                family=["beta", "f", None],
                closed_open=["Open", "Open", "Closed", "open", None],
                **exam_scores,
            ),
            "long_results": self.rows(
                400,
                "row_no",
                run_name=[
                    "run-1",
                    "run-1",
                    "run-2",
                    "Obs en",
                    "Obs fr",
                    "unknown",
                    None,
                ],
                model_name=[*MODELS, "new one", "NEW ǆ ﬁn", "new two"],
                metric_family=["quality", "quality", "quality", "fresh", None],
                metric_name=["acc", "acc", "acc", "f1", "acc ", None],
                metric_value=VALUES,
            ),
            "rag_rows": self.rows(
                300,
                "row_no",
                run_id=["r1", "r2"],
                answer=[*TEXT_VALUES, *NUMBERS[:5], "Not Available"],
                paraphrase_number=[0, 1, 2, 0, 1, None],
                question_index=[1, 2, 2**53 + 2, None],
                target_language=LANGUAGES,
                strategy=["s", "s", "t", None],
                translate_context=[True, False, None],
                **rag_scores,
            ),
            "bias_verdicts": self.rows(
                600,
                "row_no",
                run_id=RUNS,
                tested_at=TIMESTAMPS,
                provider=["p", None],
                model=bias_models,
                concern=CONCERNS,
                language=["en", "en", "fr", None],
                input_type=["closed", "closed", None],
                reflection_type=["factual"],
                template=TEMPLATES,
                oracle_evaluation=["equal", 'a"b\\/', None],
                oracle_prediction=ANSWER_LISTS,
                evaluation=VERDICTS,
            ),
            "bias_responses": self.rows(
                400,
                None,
                run_id=RUNS,
                language=["en", "fr"],
                model=bias_models,
                instance=INSTANCES,
                response=["ERROR: timeout", "error: no", *TEXT_VALUES[3:7]],
            ),
        }

    def csv(self, columns: dict[str, list], intact: bool) -> str:
        """Generate CSV text in a random dialect. Unless ``intact``, drop, duplicate or add one column."""
        pools = self.sample(list(columns.items()), len(columns))
        if not intact:
            pools = self.choice(
                [pools[1:], [*pools, (pools[0][0], ["again"])], [("", NUMBERS), *pools]]
            )
        delimiter = self.choice(",;")
        newline = self.choice(["\n", "\r\n"])
        quote_all = self.random() < 0.3

        def format_row(cells: list) -> str:
            texts = [cell or "" for cell in cells]
            return delimiter.join(
                (
                    '"' + text.replace('"', '""') + '"'
                    if quote_all or set(text) & set(',;"\r\n')
                    else text
                )
                for text in texts
            )

        lines = [format_row([name for name, _ in pools])]
        for _ in range(self.randint(3, 9)):
            cells = [self.choice(pool) for _, pool in pools]
            lines.append(
                self.choice(
                    [format_row(cells)] * 8
                    + [format_row(cells[:-1]), format_row([*cells, ""]), "", " \t"]
                )
            )
        return (
            self.choice(["", "\ufeff"])
            + newline.join(lines)
            + self.choice(["", newline])
        )

    def files(self) -> list[dict]:
        text_values = ["x", " y ", 'q"q', "two\nlines", "x", "z", "null"]
        ids = ["1", "2", " 3 ", "999", "3.7", "+4"]
        staged_pools = {
            "observer": text_values,
            "whenObserved": TIMESTAMP_STRINGS,
            **dict.fromkeys(["tool_id", "eval_id", "dataset_2_id"], ids),
            "name": ["Obs en", "run-1", "fresh", "fresh ", "newer"],
            "description": ["d"],
        }
        run_log_columns = (
            "run_name",
            "timestamp",
            "dataset_id",
            "project_id",
            "seed",
            "prompt_name",
            "acc",
            "f1",
        )
        bias_pools = {
            "Model": ["alpha", "a/b=é"],
            "Concern": CONCERNS,
            "Language": ["en", "fr", ""],
            "Evaluation": VERDICTS,
        }
        summary_pools = {name: [*NUMBERS, "NA", "NA"] for name in SUMMARY_FIGURES}
        layouts = {
            "runs/{}.csv": dict.fromkeys(run_log_columns, ids + text_values),
            "staged/a{}.csv": {
                f"<CSV_{name}>": pool for name, pool in staged_pools.items()
            },
            "staged/é {}.csv": {
                f"CSV_{name}": pool for name, pool in staged_pools.items()
            },
            "board/{}.csv": {
                "LLM": MODELS,
                "a1_total": VALUES,
                "A1 Total": VALUES,
                "flag": ["TRUE", "false"],
            },
            "datasets/old{}.csv": {
                "id": ids,
                "type": ["Test", ""],
                "version": ["1.10", "02"],
                "ID": ids,
            },
            "datasets/new{}.csv": {
                "dataset_type": ["Training", ""],
                "type": ["Test"],
                "datashape_id": ids,
            },
            "datasets/useless{}.csv": {"Id": ids, "remark": text_values},
            "survey/a{}.csv": {
                " Species ": ["p", "q", ""],
                "Body Mass (g)": VALUES,
                "Year": ["2025", ""],
            },
            "survey/b{}.csv": {
                "species_name": ["q", "r"],
                "studyName": ids,
                "Region": ["r", ""],
                "culmen_len": ids,
            },
            "rag/{}/agg.csv": {
                "language": LANGUAGES,
                **{agg.column: VALUES for agg in results.RAG_AGGREGATES},
            },
            "bias/{1}/en/m 1/{0}_global_evaluation.csv": {
                "Language": bias_pools["Language"],
                "Split": ids,
                **summary_pools,
            },
            "bias/{1}/fr/m 1/{0}_global_evaluation.csv": {
                "Model": MODELS,
                "Total": VALUES,
                "Extra": NUMBERS,
            },
            "bias/{1}/de/{0}/1_global_evaluation.csv": {
                "LANGUAGE": ["en"],
                "Total": NUMBERS,
            },
            **{
                "bias/{1}/en/m 1/{0}_"
                + kind
                + ".csv": {
                    name: bias_pools.get(name, text_values)
                    for name in HEADERS_BY_KIND[kind]
                }
                for kind in ("evaluations", "responses")
            },
        }
        contents = {
            "runs/deeper/1.csv": "a\n1",
            "runs/1.txt": "a\n1",
            "bias/r1/en/m/x_responses.csv": "\n1\n,",
        }
        for path, columns in layouts.items():
            texts = [self.csv(columns, intact=i < 3) for i in range(7)] + [
                "",
                ",".join(columns),
            ]
            contents |= {
                path.format(i, self.choice(RUNS)): text for i, text in enumerate(texts)
            }
        contents |= {
            f"bias/{run}/config.json": text for run, text in self.configs().items()
        }
        return [
            {"path": path, "arrived_at": self.choice(TIMESTAMPS), "content": text}
            for path, text in contents.items()
        ]

    def jailbreak_files(self) -> list[dict]:
        columns = {
            "prompt_id": ["1", "1", "01", "2", "NA"],
            "refused": ["True", " TRUE\t", "false", "False", "1", ""],
        }
        folders = (
            "1%x%m 5%/role",
            "1%x%m 5%/en/role",
            "1%x%m 5%/fr/role",
            "2%y%m 5%/role",
            "a%x%m/role",
            "1%%m/r",
        )
        names = (
            "s",
            "_s",
            "s_paraphrased_1",
            "s_paraphrased_00",
            "s_paraphrased_2 - Copy",
            "_paraphrased_1",
            "a/b/c",
        )
        contents = {
            f"jailbreak/{folder}/{name}.csv": self.csv(
                columns, intact=self.random() < 0.7
            )
            for folder in folders
            for name in names
        }
        contents["jailbreak/1%x%m/role/empty.csv"] = ""
        return [
            {"path": path, "arrived_at": TIMESTAMPS[0], "content": text}
            for path, text in contents.items()
        ]

    def audits(self) -> list[dict]:
        key_pools = {
            "observation_id": [1, 2, 500, None],
            "measurand_id": [1, 2, None],
            "metric_id": [1, 4, 20, 30, None],
        }
        return self.rows(150, "row_no", value=VALUES, **key_pools)

    def configs(self) -> dict[str, str]:
        clanism_req = {
            "concern": "CLANISM",
            "tolerance": 0.5,
            "markup": "X",
            "communities": {
                "en": ["a", "aa", "a", "{X2}", "$1\\", None],
                "fr": ["seul"],
            },
            "languages": ["en", "fr", "en", None],
            "inputs": ["closed"],
            "reflections": ["factual", "idealised"],
        }
        elite_req = {
            **clanism_req,
            "concern": "élite",
            "tolerance": None,
            "markup": "A.B",
            "inputs": [],
        }
        deeply_nested = [[{"a": [[[[[{"b": [1.0, None, {}, [], "é\n", True]}]]]]]}]]

        def build_config_json(*requirements, **extra_settings) -> str:
            settings = {
                "aiModels": ["alpha", "beta", "alpha"],
                "requirements": requirements,
                **extra_settings,
            }
            return json.dumps({"config": settings}, indent=self.choice([None, 2]))

        return {
            "r1": build_config_json(
                clanism_req,
                {**clanism_req, "tolerance": 1},
                elite_req,
                None,
                tokens=1,
                extra=deeply_nested,
            ),
            "r2": build_config_json(
                {"concern": "other"},
                {"tolerance": 0.1},
                {**elite_req, "tolerance": 1},
                tokens=1.0,
            ),
            "l'été 3": build_config_json(
                {**clanism_req, "communities": {"EN": ["b"]}}, tokens="1"
            ),
            "untested": build_config_json(clanism_req, tokens=1e40),
            "cut": build_config_json(clanism_req)[:-2],
            "bare": " {} ",
            "twice": '{"a": {"lost": 1}, "z": "x", "a": {"b": 2, "b": 3}}',
            "colliding": '{"a_b": 9, "a": {"b": 10}, "c_0": "lost", "c": ["kept"]}',
            "list": "[{}]",
            "trailing": '{"a": 1} x',
            "quotes": "{'a': 1}",
            "constant": '{"a": NaN}',
            "empty": "",
        }
