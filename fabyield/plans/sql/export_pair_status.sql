-- Whether both files of each export have landed, and when.
SELECT export_id,
       max(received_at) FILTER (WHERE kind = 'matrix') AS matrix_received,
       max(received_at) FILTER (WHERE kind = 'labels') AS labels_received,
       count(*) AS deliveries,
       (count(*) FILTER (WHERE kind = 'matrix') > 0 AND count(*) FILTER (WHERE kind = 'labels') > 0) AS complete
FROM export_files GROUP BY export_id
