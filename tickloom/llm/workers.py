"""Cache function results across tasks within a Python worker process."""

import sys
from collections.abc import Callable
from functools import lru_cache, wraps
from types import ModuleType

_CACHE_REGISTRY_NAME = "tickloom_worker_caches"


def worker_cache(maxsize: int) -> Callable[[Callable], Callable]:
    """Like `lru_cache`, for a function with hashable arguments that is serialized with a task.

    An `lru_cache` function is pickled by reference, which would require the package to be installed
    on the executors. Each task also deserializes its own copy of the module globals, so the cache
    is stored in `sys.modules` instead.
    """

    def decorator(func: Callable) -> Callable:
        name = f"{func.__module__}.{func.__qualname__}"

        @wraps(func)
        def wrapper(*args: object) -> object:
            if _CACHE_REGISTRY_NAME not in sys.modules:
                sys.modules[_CACHE_REGISTRY_NAME] = ModuleType(_CACHE_REGISTRY_NAME)
            caches = vars(sys.modules[_CACHE_REGISTRY_NAME])
            if name not in caches:
                caches[name] = lru_cache(maxsize)(func)
            return caches[name](*args)

        return wrapper

    return decorator
