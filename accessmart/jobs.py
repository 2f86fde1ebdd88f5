"""Registry of the named jobs exposed by the CLI."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from accessmart.plans import (
    broadband_market,
    broadband_models,
    conformed,
    extract_profiles,
    files,
    integrity,
    load_effects,
    mobile_market,
    mobile_series,
    municipality_codes,
    provider_names,
    providers,
    publishing,
    trial_loads,
)
from accessmart.streaming import monitors

Job = Callable[..., DataFrame]

_MODULES = (
    files,
    conformed,
    trial_loads,
    load_effects,
    extract_profiles,
    municipality_codes,
    integrity,
    mobile_series,
    mobile_market,
    broadband_market,
    providers,
    provider_names,
    broadband_models,
    publishing,
    monitors,
)


def _discover_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in the module whose first parameter is `spark`."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(function).parameters)) == "spark"
    }


JOBS = {
    name: job for module in _MODULES for name, job in _discover_jobs(module).items()
}
