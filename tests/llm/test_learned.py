"""Workers that several operators use one after the other."""

import weakref

from ordermart.llm.learned import forget, learned
from ordermart.llm.toxicity import Savings


def test_a_worker_keeps_one_learned_thing_at_a_time():
    first = weakref.ref(learned(Savings, b" bad ", b" good "))
    assert learned(Savings, b" bad ", b" good ") is first()
    second = weakref.ref(learned(Savings, b" worse ", b" good "))
    assert first() is None and second() is not None
    forget()
    assert second() is None
