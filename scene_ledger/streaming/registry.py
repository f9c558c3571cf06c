"""Registry of streaming jobs, keyed by name."""

from scene_ledger.streaming import catalog, failures, ledger, log

STREAM_JOBS = {
    job.name: job
    for job in (
        log.LOG_STREAM,
        log.STEP_EVENT_STREAM,
        log.OUTCOME_STREAM,
        log.PROGRESS_STREAM,
        log.WORKER_STREAM,
        log.CLOUD_STREAM,
        ledger.REPORT_STREAM,
        ledger.CLAIM_STREAM,
        ledger.REQUEST_STREAM,
        catalog.INTAKE_STREAM,
        failures.FAILURE_STREAM,
    )
}
