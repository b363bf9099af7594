from shopsmith.llm.tables import WordMemo, worker_memory


class Lengths(WordMemo):
    def __init__(self, name="", room=5_000):
        super().__init__(room)
        self.name = name

    def compute(self, word):
        return len(word)


def test_a_worker_holds_the_memory_of_one_operator():
    first = worker_memory(Lengths, "first")
    assert worker_memory(Lengths, "first") is first
    freed = []

    class Tracked(Lengths):
        def __del__(self):
            freed.append(self.name)

    worker_memory(Tracked, "second")
    worker_memory(Lengths, "third")
    assert freed == ["second"]
    assert worker_memory(Lengths, "first") is not first


def test_word_memory_is_bounded_in_bytes():
    memo = Lengths()
    for i in range(2_000):
        assert memo[f"word {i % 700}"] == len(f"word {i % 700}")
    assert 0 < len(memo) + len(memo.older) < 80
