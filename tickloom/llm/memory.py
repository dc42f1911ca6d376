"""Release freed heap memory to the operating system after a memory-intensive step."""

import ctypes
import sys
from collections.abc import Callable
from functools import wraps


def releasing_memory(function: Callable) -> Callable:
    """Decorate a driver-side function to call `malloc_trim`, where available, after it returns.

    Use this when a function's peak memory far exceeds the size of its result. Otherwise the glibc
    allocator retains the freed memory for the lifetime of the application, making it unavailable
    to the JVM, which shares the Spark driver's memory with Python.
    """

    @wraps(function)
    def wrapper(*args: object, **kwargs: object) -> object:
        result = function(*args, **kwargs)
        if sys.platform == "linux" and hasattr(
            libc := ctypes.CDLL(None), "malloc_trim"
        ):
            libc.malloc_trim(ctypes.c_size_t(0))
        return result

    return wrapper
