"""Select the jailbreak tester's result files and extract metadata from their paths.

Each attack has one file for a prompt set's original prompts and one for each paraphrase. English
runs may omit the language folder::

    jailbreak/<stamp>%<experiment>%<model>/[<language>/]<attack>/<prompt set>[_paraphrased_<n>].csv
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, nullif, regexp_extract, zeroifnull

_RESULT_PATH_PATTERN = r"\Ajailbreak/([0-9]+%[^/%]+%([^/]+))/(?:([^/]+)/)?([^/]+)/([^/]+?)(?:_paraphrased_([0-9]{1,9}))?\.csv\z"

FILE_METADATA_COLUMNS = (
    "run_id",
    "model",
    "language",
    "attack",
    "prompt_set",
    "paraphrase_number",
)


def is_result_file() -> Column:
    return col("path").rlike(_RESULT_PATH_PATTERN)


def result_files(files_df: DataFrame) -> DataFrame:
    """Filter to result files and add ``FILE_METADATA_COLUMNS``. Original prompts have paraphrase number 0."""
    metadata = {
        name: regexp_extract("path", _RESULT_PATH_PATTERN, group)
        for group, name in enumerate(FILE_METADATA_COLUMNS, 1)
    }
    metadata["language"] = coalesce(nullif(metadata["language"], lit("")), lit("en"))
    metadata["paraphrase_number"] = zeroifnull(
        metadata["paraphrase_number"].try_cast("bigint")
    )
    return files_df.filter(is_result_file()).withColumns(metadata)
