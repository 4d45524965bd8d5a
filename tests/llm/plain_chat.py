"""Single-machine reference implementation of chat windowing, processing one turn at a time."""

import hashlib
import re
from collections import defaultdict

from windtally.llm.chat_windows import WindowBudget


def group_turns_by_conversation(
    rows: list[tuple],
) -> dict[int | None, list[tuple[str, str]]]:
    """Group ``(conv_id, turn, role, text)`` rows into ordered ``(role, text)`` pairs by id."""
    grouped = defaultdict(list)
    for conv_id, turn, role, text in rows:
        grouped[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    return {
        conv_id: [row[2:] for row in sorted(turns)]
        for conv_id, turns in grouped.items()
    }


def compute_digests(turns: list[tuple[str, str]]) -> tuple[int, str, int, str]:
    """Return the count and digest of the turns, and the length and digest of the assistant text."""
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    assistant_text = "".join(text for role, text in turns if role == "assistant")
    digests = [
        hashlib.sha256(text.encode()).hexdigest()
        for text in (transcript, assistant_text)
    ]
    return len(turns), digests[0], len(assistant_text), digests[1]


def escape(text: str) -> str:
    return re.sub(
        r"<\\*/?s>|\[\\*/?INST]", lambda match: f"{match[0][0]}\\{match[0][1:]}", text
    )


def tokens(turns: list[tuple[str, str]]) -> int:
    token_pattern = re.compile(r"[A-Za-z]{1,4}|[0-9]{1,3}|\S", re.ASCII)
    return sum(
        3 + len(token_pattern.findall(f"{escape(role)} {escape(text)}"))
        for role, text in turns
    )


def build_windows(
    turns: list[tuple[str, str]], budget: WindowBudget, section_turns: int
) -> list[tuple]:
    """Return the text, token count, repeated turn count and loss spans of each window."""
    system_turns = turns[:1] if turns[0][0] == "system" else []
    windows = [(list(system_turns), 0)]
    for index in range(len(system_turns), len(turns)):
        window_turns, turn = windows[-1][0], turns[index]
        fits = 1 + tokens([*window_turns, turn]) <= budget.max_tokens or index == len(
            system_turns
        )
        if fits and (index == 0 or index % section_turns):
            window_turns.append(turn)
            continue
        history = turns[max(index - budget.history_turns, len(system_turns)) : index]
        history_budget = min(
            budget.max_tokens - 1 - tokens([*system_turns, turn]), budget.history_tokens
        )
        while history and tokens(history) > history_budget:
            history.pop(0)
        windows.append(
            ([*system_turns, *history, turn], len(system_turns) + len(history))
        )
    return [
        _render_window(window_turns, n_repeated) for window_turns, n_repeated in windows
    ]


def _render_window(window_turns: list[tuple[str, str]], n_repeated: int) -> tuple:
    text, loss_spans = "<s>", []
    for index, (role, content) in enumerate(window_turns):
        text += f"[INST]{escape(role)}[/INST]"
        if role == "assistant" and index >= n_repeated:
            loss_spans.append((len(text), len(text) + len(escape(content))))
        text += f"{escape(content)}</s>"
    return text, 1 + tokens(window_turns), n_repeated, loss_spans
