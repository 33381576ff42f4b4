"""Registry of all jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from quizmill.plans import (
    comparison,
    deliveries,
    end_to_end,
    enrichment,
    evaluation,
    ingestion,
    learning,
    maintenance,
    merging,
    monitoring,
    parsing,
    preparation,
    quality,
    replies,
)
from quizmill.streaming import answers, calls, documents

_JOB_MODULES = (
    *(
        end_to_end,
        deliveries,
        preparation,
        parsing,
        ingestion,
        enrichment,
        replies,
        evaluation,
    ),
    *(
        maintenance,
        merging,
        quality,
        monitoring,
        comparison,
        learning,
        documents,
        answers,
        calls,
    ),
)

# A job is any public function whose first two parameters are ``spark`` and ``data_dir``.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _JOB_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}
