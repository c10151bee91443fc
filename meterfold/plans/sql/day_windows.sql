-- with: request_windows
SELECT request_id, window_no, window_start, window_end, problem FROM request_windows
