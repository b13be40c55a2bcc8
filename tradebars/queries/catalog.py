"""Registry of predefined queries by name, used by the CLI."""

import inspect

from tradebars.queries import (
    audits,
    ingest,
    jobs,
    models,
    reports,
    streams,
    telemetry,
    trades,
    warehouse,
)

QUERIES = {
    name: function
    for module in (
        ingest,
        trades,
        warehouse,
        reports,
        jobs,
        telemetry,
        audits,
        streams,
        models,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
