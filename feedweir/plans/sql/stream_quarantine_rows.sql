-- uses: feed_cleaned
SELECT batch_id, pos, id, if(valid, 'clean', 'quarantine') AS route, faults AS reasons FROM feed_cleaned
