SELECT video_id, view_count, replace(format('{:,}', view_count), ',', '.') AS Views FROM videos
