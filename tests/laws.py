"""Slow but simple reference implementations and invariants for testing the distributed jobs."""

import re
from collections.abc import Mapping, Sequence

from scene_ledger.sources.tables import FINAL_STATUSES, LEDGER


def matches_pattern(text: str | None, pattern: str) -> bool:
    """Return whether the text contains a match for the SQL LIKE pattern."""
    wildcards = {"%": ".*", "_": "."}
    tokens = re.findall(r"(?s)\\.|.", f"{pattern}%")
    regex = "".join(wildcards.get(token) or re.escape(token[-1]) for token in tokens)
    return text is not None and re.search(rf"(?s){regex}\Z", text) is not None


def assert_fair_allocation(
    allocations: Mapping[str, Sequence],
    queues: Mapping[str, Sequence],
    demand: Mapping[str, int],
) -> None:
    """Assert that no item is assigned twice or skipped, and demand is met while items remain."""
    allocated = [item for items in allocations.values() for item in items]
    assert len(allocated) == len(set(allocated))
    for lane, requested in demand.items():
        queue, assigned = queues.get(lane, []), allocations.get(lane, [])
        first_free = next(
            (i for i, item in enumerate(queue) if item not in allocated), len(queue)
        )
        assert set(assigned) <= set(queue[:first_free])
        assert len(assigned) == requested or (
            len(assigned) < requested and first_free == len(queue)
        )


class SequentialLedger:
    """Reference ledger that applies valid events sequentially. Scenes must be in queue order."""

    def __init__(self, jobs: list[dict], scenes: list[dict]):
        self.jobs = {job["id"]: dict.fromkeys(LEDGER.columns) | job for job in jobs}
        self.addresses = {scene["id"]: scene["uri_body"] for scene in scenes}
        self.last_id = max(self.jobs, default=0)
        self.lines = []

    def take(self, requests: list[dict], reports: list[dict]) -> None:
        """Apply events in timestamp order, with requests before reports on ties."""
        for event in sorted(
            requests + reports, key=lambda e: (e["ts"], e.get("seq", -1))
        ):
            handlers = {
                None: self._report,
                "process": self._process,
                "retry": self._retry,
            }
            handlers.get(event.get("action"), self._move)(event)

    def rows(self) -> list[tuple]:
        """Return the ledger rows ordered by job ID."""
        return [
            tuple(self.jobs[key][name] for name in LEDGER.columns)
            for key in sorted(self.jobs)
        ]

    def _of(self, processor_id: int) -> list[dict]:
        eligible = (
            job for job in self.jobs.values() if job["src_product_id"] in self.addresses
        )
        return [job for job in eligible if job["processor_id"] == processor_id]

    def _start(self, job: dict, event: dict, **fields) -> None:
        job.update(
            status="running",
            worker_id=event["worker_id"],
            updated_at=event["ts"],
            **fields,
        )

    def _process(self, event: dict) -> None:
        claimed = {job["src_product_id"] for job in self.jobs.values()}
        for scene_id, uri in self.addresses.items():
            if scene_id not in claimed and matches_pattern(
                uri, event.get("src_pattern") or "MSIL1C"
            ):
                self.last_id += 1
                job = self.jobs[self.last_id] = dict.fromkeys(LEDGER.columns)
                job.update(
                    id=self.last_id,
                    processor_id=event["processor_id"],
                    src_product_id=scene_id,
                )
                self._start(
                    job, event, action="process", attempts=1, start_time=event["ts"]
                )
                return

    def _retry(self, event: dict) -> None:
        failed_jobs = [
            job for job in self._of(event["processor_id"]) if job["status"] == "failed"
        ]
        if failed_jobs:
            job = min(failed_jobs, key=lambda job: (job["attempts"], job["id"]))
            worker_info = f"Old worker ID: {job['worker_id']}, new worker ID: {event['worker_id']}"
            self._start(job, event, attempts=job["attempts"] + 1)
            self._log(
                job, event, f"Retrying job. {worker_info}, attempt: {job['attempts']}"
            )

    def _move(self, event: dict) -> None:
        old_id = event["old_processor_id"]
        new_id = event["new_processor_id"]
        target_scenes = {job["src_product_id"] for job in self._of(new_id)}
        candidates = [
            job
            for job in self._of(old_id)
            if job["src_product_id"] not in target_scenes
        ]
        if candidates:
            job = min(candidates, key=lambda job: job["id"])
            self._start(
                job, event, processor_id=new_id, action=event["action"], attempts=1
            )
            self._log(job, event, f"Update started from {old_id} to {new_id}")

    def _report(self, event: dict) -> None:
        job = self.jobs.get(event["job_id"])
        status = event["status"]
        is_current_run = job and (job["status"], job["processor_id"]) == (
            "running",
            event["processor_id"],
        )
        if not is_current_run or status not in FINAL_STATUSES:
            return
        job.update(status=status, finished_time=event["ts"], updated_at=event["ts"])
        self._log(job, event, f"Final status set to {status.upper()}")
        if status != "finished":
            job["err_msg"] = event["message"]
        elif job["action"] == "delete":
            del self.jobs[job["id"]]
        else:
            job["dst_path"] = event["dst_path"]

    def _log(self, job: dict, event: dict, message: str) -> None:
        self.lines.append((job["id"], event["ts"], message))
