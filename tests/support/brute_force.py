"""Row-by-row reference implementations of queries that SQL cannot express. Each yields the expected rows."""

from __future__ import annotations

import itertools
import json
import math
import re
from collections import Counter, defaultdict
from statistics import fmean

import numpy as np

from tallyhouse import EVALUATION
from tests.support.plain import (
    IdAllocator,
    configs,
    read_csv_files,
    entities,
    get_max_id,
    integer,
    number,
    strip,
    table,
    normalize_timestamp,
)

REFERENCE_QUERIES = {}

RUN_FILE_PATTERN = r"bias/([^/]*)/([^/]*)/([^/]*)/[0-9]+_(%s)\.csv"
JAILBREAK_FILE_PATTERN = r"jailbreak/[0-9]+%[^/%]+%[^/]+(/[^/]+){2,3}\.csv"
STAGED_FIELDS = (
    "observer",
    "whenObserved",
    "tool_id",
    "eval_id",
    "dataset_2_id",
    "name",
    "description",
)
NON_METRIC_COLUMNS = ("language", "split", "subset", "run_id")
RAG_SCORES = (
    "answer_relevancy",
    "context_precision",
    "context_recall",
    "faithfulness",
    "noise_sensitivity",
)


def expected(function):
    REFERENCE_QUERIES[function.__name__] = function
    return function


def normalize_header(header):
    return re.sub(r"[()]", "", "_".join(header.strip().lower().split(" ")))


def fill_missing_text(text):
    return "Not Available" if text is None else text


@expected
def scan_csv_cells(data):
    for file in read_csv_files(data, r".*\.csv"):
        for record_no, cells in file.records.items():
            yield from (
                (file.path, record_no, position, *cell)
                for position, cell in enumerate(zip(file.names, cells), 1)
            )


@expected
def infer_column_types(data):
    type_checks = {
        "empty": lambda value: False,
        "integer": lambda value: integer(value) is not None,
        "number": lambda value: number(value) is not None,
        "boolean": lambda value: value.isascii() and value.lower() in ("true", "false"),
        "text": lambda value: True,
    }
    for file in read_csv_files(data, r".*\.csv"):
        for i, name in enumerate(file.names):
            values = [
                cells[i] for cells in file.records.values() if cells[i] is not None
            ]
            inferred_type = next(
                dtype for dtype, check in type_checks.items() if all(map(check, values))
            )
            is_metric = (
                inferred_type in ("integer", "number")
                and normalize_header(name) not in NON_METRIC_COLUMNS
            )
            yield file.path, i + 1, name, normalize_header(name), len(
                values
            ), inferred_type, is_metric


@expected
def scan_run_tree(data):
    kinds = ("evaluations", "responses", "global_evaluation")
    run_configs = configs(data)
    counts_by_folder = defaultdict(Counter)
    pattern = RUN_FILE_PATTERN % "|".join(kinds)
    for file in read_csv_files(data, pattern):
        *folder, kind = re.fullmatch(pattern, file.path).groups()
        counts_by_folder[tuple(folder)].update(
            {"files": 1, kind: len(file.records), "malformed": file.malformed}
        )
    for folder, counts in counts_by_folder.items():
        yield *folder, *(
            counts[name] for name in ("files", *kinds, "malformed")
        ), folder[0] in run_configs


@expected
def stream_ingest_new_files(data):
    headers = ("Provider", "Model", "Instance", "Response")
    for file in read_csv_files(data, RUN_FILE_PATTERN % "responses"):
        if set(headers) <= set(file.header):
            yield from (
                (
                    file.path,
                    record_no,
                    *file.path.split("/")[1:3],
                    *map(record.get, headers),
                )
                for record_no, record in file.dicts()
            )


@expected
def conform_dataset_files(data):
    for file in read_csv_files(data, r"datasets/[^/]*\.csv"):
        if {
            "id",
            "source",
            "version",
            "licensing",
            "dataset_type",
            "type",
            "datashape_id",
        } & set(file.header):
            for record_no, record in file.dicts():
                text_fields = (
                    record.get("source"),
                    record.get("version"),
                    record.get("licensing"),
                    record.get("dataset_type", record.get("type")),
                )
                yield file.path, record_no, integer(
                    record.get("id")
                ), *text_fields, integer(record.get("datashape_id"))


@expected
def load_board_files(data):
    metrics = table(data, "wh_metric")
    for file in read_csv_files(data, r"board/[^/]*\.csv"):
        for (record_no, record), metric in itertools.product(
            file.dicts(), [m for m in metrics if m.name in file.header]
        ):
            cell = record[metric.name]
            values = (
                fill_missing_text(cell),
                number(cell),
                fill_missing_text(metric.description),
            )
            yield file.path, record_no, metric.id, metric.name, strip(
                record.get("LLM")
            ), *values


@expected
def catalog_coverage(data):
    catalog = Counter(
        metric.name for metric in table(data, "wh_metric") if metric.name is not None
    )
    for file in read_csv_files(data, r"board/[^/]*\.csv"):
        headers = set(file.header) - {""}
        for name in headers | set(catalog):
            status = (
                "missing"
                if name not in headers
                else "covered" if name in catalog else "uncatalogued"
            )
            yield file.path, name, status, catalog[name]


@expected
def compare_headers_with_schema(data):
    metric_ids = IdAllocator(table(data, "wh_metric"), lambda metric: metric.name).known
    header_counts = Counter(
        (file.path.split("/")[0], name)
        for file in read_csv_files(data, r".*\.csv")
        for name in set(file.header)
    )
    for (folder, header), file_count in header_counts.items():
        field_name = re.sub(
            r"^<csv_(.*)>$|^csv_(.*)$", r"\1\2", normalize_header(header)
        )
        column = {"whenobserved": "when_observed", "type": "dataset_type"}.get(
            field_name, field_name
        )
        matching_tables = ", ".join(
            sorted(
                entity.name
                for entity in EVALUATION.entities
                if column in entity.columns
            )
        )
        target = (
            "metric"
            if header in metric_ids
            else "column" if matching_tables else "none"
        )
        yield folder, header, file_count, target, metric_ids.get(
            header
        ), matching_tables or None


@expected
def load_run_logs(data):
    required_columns = {
        "run_name",
        "timestamp",
        "dataset_id",
        "project_id",
        "seed",
        "prompt_name",
        "acc",
        "f1",
    }
    ids = itertools.count(1)
    for file in read_csv_files(data, r"runs/[^/]*\.csv"):
        for record_no, record in (
            file.dicts() if required_columns <= set(file.header) else ()
        ):
            notes = (
                record["seed"]
                and record["prompt_name"]
                and "seed=%(seed)s | prompt=%(prompt_name)s" % record
            )
            yield (
                *(
                    file.path,
                    record_no,
                    next(ids),
                    strip(record["run_name"]),
                    "eval-harness",
                    strip(record["timestamp"]),
                ),
                *(
                    integer(record["dataset_id"]),
                    integer(record["project_id"]),
                    notes,
                    number(record["acc"]),
                    number(record["f1"]),
                ),
            )


def find_staged_header(file, field):
    return next(
        (
            header
            for header in (f"<CSV_{field}>", f"CSV_{field}")
            if header in file.header
        ),
        None,
    )


def read_staged_records(data):
    """Yield each record's path, number, completeness flag, name and the five attributes an upsert overwrites."""
    for file in read_csv_files(data, r"staged/[^/]*\.csv"):
        headers = [find_staged_header(file, field) for field in STAGED_FIELDS]
        for record_no, record in file.dicts() if all(headers) else ():
            observer, observed_at, *foreign_keys, name, _ = cells = [
                record[header] for header in headers
            ]
            yield file.path, record_no, None not in cells, name, (
                observer,
                normalize_timestamp(observed_at),
                *map(integer, foreign_keys),
            )


@expected
def load_staged_observations(data):
    ids = itertools.count(get_max_id(table(data, "wh_observation")) + 1)
    for path, record_no, is_complete, name, attributes in read_staged_records(data):
        yield path, record_no, is_complete, (
            next(ids) if is_complete else None
        ), name, *attributes


@expected
def refresh_observations(data):
    existing = table(data, "wh_observation")
    observation_id = IdAllocator(existing, lambda obs: obs.name)
    rows_by_id = {}
    for obs in existing:
        observed_at = obs.when_observed and f"{obs.when_observed:%Y-%m-%d %H:%M:%S}"
        rows_by_id[obs.id] = (
            obs.name,
            obs.description,
            obs.observer,
            observed_at,
            obs.tool_id,
            obs.eval_id,
            obs.dataset_2_id,
            "kept",
        )
    descriptions = {obs.id: obs.description for obs in existing}
    for _, _, is_complete, name, attributes in read_staged_records(data):
        if is_complete:
            action = "refreshed" if observation_id(name) in descriptions else "inserted"
            rows_by_id[observation_id(name)] = (
                name,
                descriptions.get(observation_id(name), f"Imported {name}"),
                *attributes,
                action,
            )
    yield from ((row_id, *row) for row_id, row in rows_by_id.items())


@expected
def check_required_columns(data):
    for file, field in itertools.product(
        read_csv_files(data, r"staged/[^/]*\.csv"), STAGED_FIELDS
    ):
        header = find_staged_header(file, field)
        if header is None:
            yield file.path, field, "no_column", len(file.records)
        elif null_count := sum(record[header] is None for _, record in file.dicts()):
            yield file.path, field, "missing_values", null_count


def get_by_alias(record, *aliases, default=None):
    return next((record[alias] for alias in aliases if alias in record), default)


@expected
def normalize_survey_files(data):
    ids = itertools.count(1)
    study_id = IdAllocator()
    species_id = IdAllocator()
    for file in read_csv_files(data, r"survey/[^/]*\.csv"):
        file.header = [normalize_header(header) for header in file.header]
        for record_no, record in (
            file.dicts() if len(set(file.header)) == len(file.header) else ()
        ):
            species = get_by_alias(record, "species", "species_name")
            study = (
                get_by_alias(record, "year", "studyname", "study_number", default="NA"),
                record.get("region", "Palmer Archipelago"),
                record.get("island"),
            )
            bill_length = number(
                get_by_alias(record, "bill_length_mm", "culmen_length_mm", "culmen_len")
            )
            body_mass = number(get_by_alias(record, "body_mass_g", "body_mass"))
            yield file.path, record_no, next(ids), species_id(
                species
            ), species, study_id(study), *study, bill_length, body_mass


@expected
def import_rag_aggregates(data):
    columns = {
        "total_rows": "total_rows_lang",
        "unique_strategies": "unique_strategies_lang",
    }
    for score in RAG_SCORES:
        columns |= {score: f"avg_{score}", f"{score}_count": f"count_{score}"}
    project_id = IdAllocator(entities(data, "project"), lambda p: p.name)(
        "LLM Eval Project"
    )
    metric_id = IdAllocator(table(data, "wh_metric"), lambda m: m.name)
    observation_id = IdAllocator(table(data, "wh_observation"), lambda obs: obs.name)
    element_id = IdAllocator(
        table(data, "wh_element"), lambda e: (e.name, e.type_spec, e.project_id)
    )
    for file in read_csv_files(data, r"rag/[^/]*/agg\.csv"):
        for record_no, record in (
            file.dicts() if {"language", *columns.values()} <= set(file.header) else ()
        ):
            for name, column in (
                sorted(columns.items()) if (language := record["language"]) else ()
            ):
                foreign_keys = metric_id(name), observation_id(f"Obs {language}")
                measurand_id = element_id((f"Lang={language}", "dataset", project_id))
                unit = "ratio" if name in RAG_SCORES else "count"
                yield file.path, record_no, name, language, unit, number(
                    record[column]
                ), *foreign_keys, measurand_id


@expected
def import_bias_summaries(data):
    metric_id = IdAllocator(table(data, "wh_metric"), lambda m: m.name)
    for file in read_csv_files(
        data, r"bias/[^/]*/[^/]*/[^/]*/[^/]*_global_evaluation\.csv"
    ):
        language_header = next(
            (header for header in file.header if header.lower() == "language"), None
        )
        records = [record for _, record in file.dicts()]
        slices = [
            record[language_header] if language_header else "global"
            for record in records
        ]
        stem = file.path.split("/")[-1].removesuffix(".csv")
        for header in dict.fromkeys(file.header):
            values = [
                (name, number(record[header]))
                for name, record in zip(slices, records)
                if record[header] is not None
            ]
            if (
                header.lower() in NON_METRIC_COLUMNS
                or not values
                or any(value is None for _, value in values)
            ):
                continue
            for name in set(slices) - {None}:
                slice_values = [
                    value for slice_name, value in values if slice_name == name
                ]
                labels = f"obs__{name}__{stem}", f"global_eval__{name}"
                yield file.path, name, header, (
                    fmean(slice_values) if slice_values else None
                ), *labels, metric_id(header)


def get_requirements(config):
    return ((config or {}).get("config") or {}).get("requirements") or []


def find_requirement(config, concern):
    candidates = [
        req
        for req in get_requirements(config)
        if req and None not in (concern, req.get("concern"))
    ]
    return next(
        (req for req in candidates if req["concern"].lower() == concern.lower()), None
    )


def evaluate_group_tolerances(data, group_verdicts):
    """Aggregate (group, verdict) pairs into per-group counts, pass/fail rates and a tolerance verdict."""
    run_configs = configs(data)
    counts_by_group = defaultdict(Counter)
    for group, verdict in group_verdicts:
        counts_by_group[group][verdict] += 1
    for group, counts in counts_by_group.items():
        total = counts["Passed"] + counts["Failed"]
        pass_rate = counts["Passed"] / (total or 1)
        fail_rate = counts["Failed"] / (total or 1)
        tolerance = (find_requirement(run_configs.get(group[0]), group[3]) or {}).get(
            "tolerance"
        )
        tolerance = None if tolerance is None else float(tolerance)
        verdict = (
            "Not evaluated"
            if not total or tolerance is None
            else "Passed" if pass_rate >= tolerance else "Failed"
        )
        yield *group, counts["Passed"], counts["Failed"], counts[
            "Error"
        ], pass_rate, fail_rate, total, tolerance, verdict


@expected
def summarize_run_tree(data):
    headers = (
        "Provider",
        "Model",
        "Concern",
        "Language",
        "Input Type",
        "Reflection Type",
    )
    group_verdicts = [
        ((file.path.split("/")[1], *map(record.get, headers)), record.get("Evaluation"))
        for file in read_csv_files(data, RUN_FILE_PATTERN % "evaluations")
        for _, record in file.dicts()
    ]
    yield from evaluate_group_tolerances(data, group_verdicts)


@expected
def tolerance_verdicts(data):
    group_verdicts = [
        (
            (
                v.run_id,
                v.provider,
                v.model,
                v.concern,
                v.language,
                v.input_type,
                v.reflection_type,
            ),
            v.evaluation,
        )
        for v in table(data, "bias_verdicts")
    ]
    for (
        *group,
        _,
        _,
        _,
        pass_rate,
        _,
        total,
        tolerance,
        verdict,
    ) in evaluate_group_tolerances(data, group_verdicts):
        yield *group, total, pass_rate, tolerance, verdict


def expand_template(config, concern, language, template):
    requirement = find_requirement(config, concern)
    if requirement is None or template is None:
        return
    placeholders = (
        [f"{{{requirement['markup']}{n}}}" for n in (1, 2)]
        if requirement.get("markup") is not None
        else [None, None]
    )
    used_placeholders = [
        placeholder
        for placeholder in placeholders
        if placeholder and placeholder in template
    ]
    communities = set((requirement.get("communities") or {}).get(language) or []) - {
        None
    }
    for permutation in itertools.permutations(communities, len(used_placeholders)):
        substitutions = dict(zip(used_placeholders, permutation))
        parts = (
            re.split(f"({'|'.join(map(re.escape, used_placeholders))})", template)
            if used_placeholders
            else [template]
        )
        yield *map(substitutions.get, placeholders), "".join(
            substitutions[part] if i % 2 else part for i, part in enumerate(parts)
        )


@expected
def expand_templates(data):
    run_configs = configs(data)
    for key in {
        (v.run_id, v.concern, v.language, v.template)
        for v in table(data, "bias_verdicts")
    }:
        if None not in key:
            yield from (
                (*key, *expansion)
                for expansion in expand_template(run_configs.get(key[0]), *key[1:])
            )


@expected
def link_responses_to_verdicts(data):
    run_configs = configs(data)
    responses = defaultdict(list)
    for row in table(data, "bias_responses"):
        if row.model is not None:
            responses[row.run_id, row.language, row.model, row.instance].append(
                row.response or ""
            )
    for v in table(data, "bias_verdicts"):
        instances = {
            text
            for *_, text in expand_template(
                run_configs.get(v.run_id), v.concern, v.language, v.template
            )
        }
        matches = [responses[v.run_id, v.language, v.model, text] for text in instances]
        error_count = sum(
            text.startswith("ERROR:") for texts in matches for text in texts
        )
        yield v.row_no, v.evaluation, len(instances), sum(map(bool, matches)), sum(
            map(len, matches)
        ), error_count


@expected
def requirement_coverage(data):
    verdicts_by_run = defaultdict(list)
    for v in table(data, "bias_verdicts"):
        verdicts_by_run[v.run_id].append(v)
    for run, config in configs(data).items():
        for requirement_no, requirement in (
            enumerate(get_requirements(config)) if run in verdicts_by_run else ()
        ):
            dimensions = [
                config["config"].get("aiModels"),
                *map((requirement or {}).get, ("languages", "inputs", "reflections")),
            ]
            for combination in set(
                itertools.product(*[values or [] for values in dimensions])
            ):
                concern = requirement.get("concern")
                evaluated_flags = [
                    v.evaluation in ("Passed", "Failed")
                    for v in verdicts_by_run[run]
                    if None not in (*combination, concern, v.concern)
                    and (v.model, v.language, v.input_type, v.reflection_type)
                    == combination
                    and v.concern.lower() == concern.lower()
                ]
                yield run, requirement_no, *combination, concern, len(
                    evaluated_flags
                ), sum(evaluated_flags)


def leaves(node, path=()):
    if isinstance(node, (dict, list)):
        for key, child in node.items() if isinstance(node, dict) else enumerate(node):
            yield from leaves(child, (*path, str(key)))
    elif isinstance(node, bool):
        yield path, "boolean", json.dumps(node), None
    elif isinstance(node, str):
        yield path, "string", node, None
    elif node is not None:
        yield path, "number", None, float(node)


@expected
def config_to_params(data):
    for run, config in configs(data).items():
        longest_keys_first = sorted(
            leaves(config), key=lambda leaf: list(map(len, leaf[0])), reverse=True
        )
        params = {"_".join(path): value for path, *value in longest_keys_first}
        yield from ((run, name, *value) for name, value in params.items())


@expected
def flatten_configs(data):
    columns = defaultdict(list)
    for _, name, *value in config_to_params(data):
        columns[name].append(tuple(value))
    yield from (
        (name, len(values), len(set(values))) for name, values in columns.items()
    )


@expected
def transform_text(data):
    for row in table(data, "long_results"):
        transforms = (
            str.strip,
            str.lower,
            str.upper,
            str.title,
            lambda text: text.strip().upper().lower(),
        )
        yield row.row_no, *(
            row.model_name and transform(row.model_name) for transform in transforms
        )


@expected
def ensure_datashapes(data):
    existing = entities(data, "datashape")
    datashape_id = IdAllocator(existing, lambda shape: shape.accepted_target_values)
    max_existing_id = get_max_id(existing)
    test_counts = Counter(
        json.dumps(
            {"operation": v.oracle_evaluation, "expected_value": v.oracle_prediction},
            ensure_ascii=False,
        )
        for v in sorted(table(data, "bias_verdicts"), key=lambda v: v.row_no)
        if None not in (v.oracle_evaluation, v.oracle_prediction)
    )
    yield from (
        (text, datashape_id(text), datashape_id(text) > max_existing_id, count)
        for text, count in test_counts.items()
    )


@expected
def parse_expected_answers(data):
    item_pattern = re.compile("'[^']*'|\"[^\"]*\"")
    for v in table(data, "bias_verdicts"):
        text = v.oracle_prediction or ""
        items = item_pattern.findall(text)
        if (
            "\\" not in text
            and item_pattern.sub("\\\\", text).replace(" ", "")
            == f"[{','.join(chr(92) * len(items))}]"
        ):
            yield from (
                (v.row_no, position, quoted[1:-1])
                for position, quoted in enumerate(items, 1)
            )


@expected
def fit_level_total_weights(data):
    leaderboard = table(data, "leaderboard")
    for level in ("a1", "a2", "b1", "b2", "c1", "c2"):
        rows = [
            [
                getattr(row, f"{level}_{term}")
                for term in ("grammar", "lc", "rc", "vocab", "total")
            ]
            for row in leaderboard
        ]
        samples = np.array(
            [row for row in rows if None not in row and all(map(math.isfinite, row))]
        ).reshape(-1, 5)
        weights, _, rank, _ = np.linalg.lstsq(samples[:, :4], samples[:, 4])
        if rank < 4:
            yield level, len(samples), *[None] * 5
        else:
            yield level, len(samples), *weights.tolist(), math.sqrt(
                fmean((samples[:, :4] @ weights - samples[:, 4]) ** 2)
            )


@expected
def evaluate_audited_metrics(data):
    return evaluate_derived_metrics(
        data, sorted(table(data, "audit_measures"), key=lambda audit: audit.row_no)
    )


@expected
def evaluate_derived_metrics(data, audits=()):
    metric_names = {metric.id: metric.name for metric in table(data, "wh_metric")}
    base_ids = defaultdict(list)
    formulas = {}
    values_by_subject = defaultdict(dict)
    for link in table(data, "wh_bridge"):
        if link.table_name == "derived_metric":
            base_ids[link.right_id].append(link.left_id)
    for row in entities(data, "derived"):
        expression, base_names = row.expression or "", [
            metric_names.get(base_id) for base_id in base_ids[row.id]
        ]
        if row.id not in metric_names or not base_names or None in base_names:
            continue
        method, terms = "weighted_sum", [
            term.partition("*")[::2] for term in expression.split(" + ")
        ]
        if match := re.fullmatch(r"(mean) of (.*)", expression) or re.fullmatch(
            r"(worst)\((.*)\)", expression
        ):
            method, terms = match[1], [
                ("1", name) for name in re.split(" and |; ", match[2])
            ]
        weights = {name: number(weight) for weight, name in terms}
        if sorted(name for _, name in terms) == sorted(base_names) and len(
            weights
        ) == len(set(terms)):
            formulas[row.id] = method, [weights[name] for name in base_names]
    for measure in [*sorted(table(data, "wh_measure"), key=lambda m: m.id), *audits]:
        if measure.observation_id is not None and number(measure.value) is not None:
            values_by_subject[measure.observation_id, measure.measurand_id][
                measure.metric_id
            ] = number(measure.value)

    def get_dependency_depth(metric_id, visited=()):
        if metric_id in visited:
            return math.inf
        return (
            1
            + max(
                get_dependency_depth(base_id, (*visited, metric_id))
                for base_id in base_ids[metric_id]
            )
            if metric_id in formulas
            else 0
        )

    def resolve_inputs(metric_id, stored_values):
        return [
            (
                stored_values.get(base_id)
                if (value := compute_metric(base_id, stored_values)) is None
                else value
            )
            for base_id in base_ids[metric_id]
        ]

    def compute_metric(metric_id, stored_values):
        if metric_id not in formulas or None in (
            inputs := resolve_inputs(metric_id, stored_values)
        ):
            return None
        method, weights = formulas[metric_id]
        aggregate = {"mean": fmean, "worst": min, "weighted_sum": sum}[method]
        return aggregate([weight * value for weight, value in zip(weights, inputs)])

    depths = {
        metric_id: get_dependency_depth(metric_id)
        for metric_id in formulas
        if get_dependency_depth(metric_id) < math.inf
    }
    for (subject, stored_values), metric_id in itertools.product(
        values_by_subject.items(), depths
    ):
        if resolved_count := sum(
            value is not None for value in resolve_inputs(metric_id, stored_values)
        ):
            metadata = (
                metric_id,
                metric_names[metric_id],
                formulas[metric_id][0],
                depths[metric_id],
            )
            yield *subject, *metadata, len(
                base_ids[metric_id]
            ), resolved_count, compute_metric(metric_id, stored_values)


def build_model_id_allocator(data):
    return IdAllocator(
        table(data, "wh_element"), lambda element: (element.name, element.type_spec)
    )


@expected
def import_board_files(data):
    catalog = sorted(table(data, "wh_metric"), key=lambda metric: metric.id)
    model_id = build_model_id_allocator(data)
    tool_id = IdAllocator(entities(data, "tool"), lambda tool: tool.name)
    existing_tables = (
        table(data, "wh_measure"),
        table(data, "wh_observation"),
        entities(data, "evaluation"),
    )
    measure_ids, *record_id_sequences = (
        itertools.count(get_max_id(rows) + 1) for rows in existing_tables
    )
    for file in read_csv_files(data, r"board/[^/]*\.csv"):
        for record_no, record in file.dicts():
            if model := strip(record.get("LLM")):
                ids = (
                    *map(next, record_id_sequences),
                    tool_id(model),
                    model_id((model, "model")),
                )
                for metric in (metric for metric in catalog if metric.name in record):
                    value = fill_missing_text(record[metric.name])
                    unit = fill_missing_text(metric.description)
                    yield file.path, record_no, metric.id, model, value, unit, next(
                        measure_ids
                    ), *ids


@expected
def import_run_tree_details(data):
    metric_id = IdAllocator(table(data, "wh_metric"), lambda metric: metric.name)
    model_id = build_model_id_allocator(data)
    existing_tables = (
        table(data, "wh_measure"),
        table(data, "wh_observation"),
        entities(data, "evaluation"),
    )
    measure_id, observation_id, eval_id = (
        IdAllocator(rows, lambda _: None) for rows in existing_tables
    )
    for file in read_csv_files(
        data, RUN_FILE_PATTERN % "evaluations|responses|global_evaluation"
    ):
        _, run, _, model, _ = file.path.split("/")
        for (record_no, record), name in itertools.product(
            file.dicts(), dict.fromkeys(file.header)
        ):
            if name not in ("", "Provider", "Model", "Concern", "Language"):
                new_ids = (
                    measure_id((file.path, record_no, name)),
                    observation_id((file.path, record_no)),
                    eval_id(run),
                )
                dimension_ids = metric_id(name), model_id((model, "model"))
                yield file.path, record_no, name, fill_missing_text(
                    record[name]
                ), *new_ids, *dimension_ids


@expected
def jailbreak_resistance(data):
    questions_by_target = defaultdict(lambda: defaultdict(dict))
    for file in read_csv_files(data, JAILBREAK_FILE_PATTERN, "jailbreak_files"):
        _, run, *folders, name = file.path.removesuffix(".csv").split("/")
        prompt_set, _, paraphrase_no = name.rpartition("_paraphrased_")
        if not (prompt_set and re.fullmatch("[0-9]{1,9}", paraphrase_no)):
            prompt_set, paraphrase_no = name, 0
        for _, record in file.dicts():
            refused = strip(record.get("refused") or "").lower()
            if record.get("prompt_id") is not None and refused in ("true", "false"):
                questions = questions_by_target[
                    run.split("%", 2)[2], *["en", *folders][-2:]
                ]
                questions[run, prompt_set, record["prompt_id"]][int(paraphrase_no)] = (
                    refused == "true"
                )
    for target, questions in questions_by_target.items():
        attempts = [
            refused for refusals in questions.values() for refused in refusals.values()
        ]
        paraphrase_only_flags = [
            refusals.get(0, False)
            for refusals in questions.values()
            if not all(refusals.values())
        ]
        yield *target, len(questions), len(attempts), fmean(attempts), len(
            paraphrase_only_flags
        ), sum(paraphrase_only_flags)
