SELECT detail.*, quicklook_path
FROM $job_detail detail LEFT JOIN $match_reference_l2a USING (job_id)
