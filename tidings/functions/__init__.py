"""Column expressions shared by the operators; all run inside the JVM."""

from tidings.functions.times import (event_time, is_valid_event_time, with_event_time,
                                    VALID_TIME_SHAPE)
from tidings.functions.words import WORD_PATTERN, words, lower_text

__all__ = ["event_time", "is_valid_event_time", "with_event_time", "VALID_TIME_SHAPE",
           "WORD_PATTERN", "words", "lower_text"]
