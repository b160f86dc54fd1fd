SELECT request_id, tile_id,
       (row_number() OVER (PARTITION BY request_id ORDER BY tile_south, tile_west))::INT AS tile_no,
       tile_west, tile_south, snapped::INT[] AS snapped
FROM request_tiles
