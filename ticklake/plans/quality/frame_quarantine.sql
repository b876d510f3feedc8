SELECT frame_id, reason, frame FROM inspected_frames WHERE reason IS NOT NULL
