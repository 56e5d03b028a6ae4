-- Meeting requests without their secret columns.
SELECT request_id, submitted_at, meeting_date, player1, player2, slot_index FROM meeting_requests
