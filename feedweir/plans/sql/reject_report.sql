-- uses: feed_rejects
SELECT batch_id, pos, reasons, message FROM feed_rejects
