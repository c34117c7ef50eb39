"""Column expressions shared by the jobs; all run inside the JVM."""

from flightlake.functions.codes import (
    CANCELLED_STATUS, FLOWN_STATUS, MISSING_CODE_TEXTS, REGISTRY_HEADER_NAME,
    blank_to_null, is_flown, present_code, registry_icao, snake_case, split_once,
)

__all__ = [
    "CANCELLED_STATUS", "FLOWN_STATUS", "MISSING_CODE_TEXTS", "REGISTRY_HEADER_NAME",
    "blank_to_null", "is_flown", "present_code", "registry_icao", "snake_case", "split_once",
    
    
    
]
